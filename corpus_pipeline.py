"""Pipeline that turns raw documents into a deduplicated, rebalanced corpus of token IDs.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from playhead.llm import language, mixing, quality
from playhead.llm.jaccard_join import drop_near_duplicates
from playhead.llm.pieces import encode_pieces
from playhead.llm.queries import read_table, tokenizer_file
from playhead.runtime import materialize_and_reset_stats

# Low enough that a text mixing three known languages still passes.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages learned from ``lang``.

    If no document has a ``lang``, there is no training data and all documents are kept.
    """
    model = language.fit_languages(docs)
    if model.languages == [language.UNDETERMINED]:
        return docs
    return _filter_by_score(
        language.identify_languages(_nest_row(docs), model), MIN_LANGUAGE_SCORE
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality texts, using a classifier trained on the ``labels`` table."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return _filter_by_score(
        quality.score_quality(_nest_row(docs), model), quality.THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large languages and upsample small ones, weighting each by the square root of its share.

    The expected token count is unchanged. If a language has too little data to reach its target weight,
    the shortfall is redistributed to the other languages.
    """
    return mixing.apply_mixture(
        docs, mixing.plan_mixture(docs, docs.select("doc_id", "lang"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece IDs and its three next-best segmentations."""
    return (
        encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
        .drop("text")
        .withColumn("n_pieces", size("ids"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", balance_languages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_reset_stats(stage(spark, docs, sf_dir))
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the full row as a struct, so classifier output cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))


def _filter_by_score(scored_df: DataFrame, threshold: float) -> DataFrame:
    return scored_df.filter(col("score") >= threshold).select("row.*")
