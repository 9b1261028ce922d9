"""Queries that run each operator with its production settings on a full table in ``data_dir``."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, size, zeroifnull

from playhead.llm import mixing, neighbours, quality, toxicity
from playhead.llm.examples import in_fold
from playhead.llm.jaccard_join import jaccard_groups
from playhead.llm.language import fit_languages, identify_languages
from playhead.llm.pieces import encode_pieces
from playhead.llm.token_counts import count_tokens
from playhead.llm.warc import archive_pages, list_records, parse_page_id, read_chunks
from playhead.runtime import materialize_and_reset_stats, new_work_dir

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_sha1,
       nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
FROM payloads
"""

NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[start:start + 3], ' ') FOR start IN generate_series(1, greatest(len(words) - 3, 1))]
    ) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id WHERE origin < other
)
SELECT doc_id, n_shingles, min(origin) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC archives, with revisit records for duplicate payloads, and read the records back."""
    archive_dir = archive_dir or new_work_dir(spark)
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return list_records(read_chunks(spark, archive_dir)).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
        "n_chunks",
        "intact",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding one third of them (``held_out``) from training.

    ``predicted`` uses the global threshold, and ``flagged`` uses the calibrated per-language threshold.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    scored = materialize_and_reset_stats(scored.select("doc_id", "lang", "score"))
    flagged = toxicity.flag_toxic(
        scored, toxicity.language_thresholds(scored.join(labels, "doc_id"))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return flagged.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def language_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    max_rate: float = 4.0,
) -> DataFrame:
    """Compute per-document sampling rates that match the language ``weights`` and preserve the total token count.

    The domains are learned from ``lang``. By default, a language's weight is the square root of its share.
    """
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mixture(docs, docs.select("doc_id", "lang"), weights, max_rate)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard similarity >= 85% on 4-word shingles)."""
    return jaccard_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, its three next-best segmentations, and a round-trip flag."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return encoded.select(
        "doc_id",
        size("ids").alias("n_pieces"),
        "ids",
        "score",
        "alternatives",
        "round_trip",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding one fifth of them (``held_out``) from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours in ``embeddings`` for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.search(
        index, vectors.filter(col("vec_id") % 100 == 0), neighbours.tune_ratio(index)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one quarter of them (``held_out``) from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    docs = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return docs.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )
