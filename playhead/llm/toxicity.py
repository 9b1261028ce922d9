"""Toxicity scoring with a convolutional classifier and per-language decision thresholds."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    try_divide,
)

from playhead.llm.arrays import Characters, decode_utf8, ngram_hashes, positions_in_run
from playhead.llm.convolution import ConvolutionalClassifier, NetworkSettings
from playhead.llm.examples import Examples, collect_examples
from playhead.llm.tasks import iter_text_blocks, make_text_udf
from playhead.operators.keyed import broadcast_if_small, join_on
from playhead.runtime import materialize

Scorer = Callable[[pa.Array], pa.Array]

THRESHOLD = 0.7
THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 24_000_000,
    settings: NetworkSettings = NetworkSettings(),
) -> Scorer:
    """Train a classifier on at most ``max_examples`` untruncated texts and ``max_bytes``, class-balanced if possible.

    ``labels`` has ``doc_id`` and ``toxic``; values other than 0 and 1 are ignored. If only one class
    is present, the model always returns that class as the score. With no examples it always returns 0.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).filter("toxic IN (0, 1)")
    examples = collect_examples(docs, labels, max_examples, max_bytes)
    if len(examples.labels) < 2:
        return partial(_constant_scorer, float(sum(examples.labels)))
    indices = _downsample_near_duplicates(examples)
    return ConvolutionalClassifier(
        examples.texts.take(indices),
        examples.classes[indices],
        examples.priors[1],
        settings,
    )


def score_toxicity(docs: DataFrame, model: Scorer) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. Uses only ``text``, without truncation."""
    return docs.withColumn(
        "score", make_text_udf(docs.sparkSession, model, "double")("text")
    )


def language_thresholds(
    labelled: DataFrame, default: float = THRESHOLD, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 for each ``lang``, using ``score`` and ``toxic`` from all rows.

    Thresholds are evaluated in steps of 0.01, and ties go to the one closest to ``default``.
    A null language forms its own group. Languages with fewer than ``min_examples`` of either class
    are omitted.
    """
    score_bin = least(
        floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1)
    ).alias("step")
    bin_counts = labelled.groupBy("lang", score_bin).agg(
        count_if(col("toxic") == 1).alias("toxic"),
        count_if(col("toxic") == 0).alias("clean"),
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("step"))
    true_positives = F.sum("toxic").over(desc_window)
    false_positives = F.sum("clean").over(desc_window)
    total_toxic = F.sum("toxic").over(lang_window)
    total_clean = F.sum("clean").over(lang_window)
    # All thresholds between this bin and the next lower non-empty bin give the same predictions.
    lower_bound = (lead("step", 1, -1).over(desc_window) + 1) / THRESHOLD_STEPS
    candidates = bin_counts.select(
        "lang",
        least(col("step") / THRESHOLD_STEPS, greatest(lower_bound, lit(default))).alias(
            "threshold"
        ),
        try_divide(
            2 * true_positives, true_positives + false_positives + total_toxic
        ).alias("f1"),
        (least(total_toxic, total_clean) >= min_examples).alias("enough"),
    )
    rank_key = struct("f1", -F.abs(col("threshold") - default), "threshold")
    return (
        candidates.filter("enough")
        .groupBy("lang")
        .agg(max_by("threshold", rank_key).alias("threshold"))
    )


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, default: float = THRESHOLD
) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (or ``default``) and ``flagged``, true if ``score`` reaches it."""
    joined = join_on(
        scored.drop("threshold"),
        broadcast_if_small(materialize(thresholds)),
        ["lang"],
        "left",
    )
    threshold = coalesce("threshold", lit(default))
    return joined.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _downsample_near_duplicates(
    examples: Examples, max_per_group: int = 3
) -> np.ndarray:
    """Return the indices of at most ``max_per_group`` examples per class and MinHash.

    This stops the model from learning that the words of one heavily duplicated text are toxic.
    """
    min_hashes = []
    for block in iter_text_blocks(examples.texts):
        trigrams, offsets = ngram_hashes(
            *map(
                np.ravel,
                Characters.of(decode_utf8(examples.texts[block])).word_hashes(),
            ),
            3,
        )
        min_hashes += [
            trigrams[start:end].min(initial=2**64 - 1)
            for start, end in pairwise(offsets)
        ]
    group_keys = np.array(min_hashes).view(np.int64) ^ examples.classes
    order = np.argsort(group_keys, kind="stable")
    return np.sort(order[positions_in_run(group_keys[order]) < max_per_group])


def _constant_scorer(score: float, texts: pa.Array) -> pa.Array:
    return pa.array(np.full(len(texts), score))
