"""Deterministic fold assignment, hash-based sampling and size-limited training samples."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    length,
    lit,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from playhead.functions.columns import ColumnOrName
from playhead.llm.tasks import utf8
from playhead.runtime import materialize_and_reset_stats

MAX_LABELS = 256


def in_fold(fold: int, n_folds: int) -> Column:
    """Return true where the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def draw(salt: str, *keys: ColumnOrName) -> Column:
    """Hash the salt and keys to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(salt), *keys), 11) / 2**53


def lookup_value(mapping: dict, key: ColumnOrName) -> Column:
    """Look up ``key`` in a small dictionary of numbers, returning null if it is missing."""
    if not mapping:
        return lit(None).cast("double")
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), key
    )


def stratified_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, dict]:
    """Return at most ``max_examples`` distinct texts, sampled evenly per label, and each label's total count.

    ``labels`` has two columns, a document ID and its label; null labels and empty texts are skipped.
    The sample has ``text`` (UTF-8 bytes), ``label`` and a pseudorandom ``draw``. IDs are sampled first
    and broadcast to avoid shuffling the corpus.
    """
    labels = labels.toDF("doc_id", "label").dropna()
    label_counts = dict(
        sorted(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier can tell at most {MAX_LABELS} labels apart")
    fractions = {
        label: max_examples / len(label_counts) / count
        for label, count in label_counts.items()
    }
    candidates_df = labels.withColumn(
        "draw", draw("example", "doc_id") / lookup_value(fractions, "label")
    ).where("draw < 1")
    sampled_ids_df = broadcast(candidates_df.orderBy("draw").limit(max_examples))
    texts_df = (
        docs.select("doc_id", utf8("text").alias("text"))
        .join(sampled_ids_df, "doc_id")
        .where("length(text) > 0")
    )
    deduped_df = texts_df.groupBy("doc_id", "label", "draw").agg(
        F.min("text").alias("text")
    )
    return (
        materialize_and_reset_stats(
            deduped_df.groupBy("text", "label").agg(F.min("draw").alias("draw"))
        ),
        label_counts,
    )


@dataclass(frozen=True)
class Examples:
    """An in-memory sample in random order. ``classes`` holds indices into ``labels`` and ``priors``."""

    texts: pa.Array
    classes: np.ndarray
    labels: list
    priors: np.ndarray


def collect_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> Examples:
    """Collect a :func:`stratified_sample` of untruncated texts, splitting ``max_bytes`` evenly across labels."""
    sample_df, label_counts = stratified_sample(docs, labels, max_examples)
    bytes_per_label = max_bytes // max(1, len(label_counts))
    sample_df = sample_df.where(length("text") <= bytes_per_label // 8)
    sizes = (
        sample_df.select("label", "draw", length("text").alias("size"))
        .toArrow()
        .to_pandas()
        .sort_values("draw")
    )
    draw_cutoffs = (
        sizes[sizes.groupby("label")["size"].cumsum() <= bytes_per_label]
        .groupby("label")["draw"]
        .max()
        .to_dict()
    )
    sample_table = (
        sample_df.where(col("draw") <= lookup_value(draw_cutoffs, "label"))
        .toArrow()
        .sort_by("draw")
    )
    label_names = sorted(draw_cutoffs)
    classes = np.array(
        [label_names.index(label) for label in sample_table["label"].to_pylist()], int
    )
    class_counts = np.array([label_counts[name] for name in label_names])
    return Examples(
        sample_table["text"].combine_chunks(),
        classes,
        label_names,
        class_counts / class_counts.sum(),
    )
