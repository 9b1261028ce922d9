"""Quality scores from kernel ridge regression over document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) turn the Gaussian kernel into a linear problem whose
normal equations are summed over the partitions of all labelled documents.
"""

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, stddev_pop, zeroifnull

from playhead.llm import arrays
from playhead.llm.arrays import DIGIT, LETTER, SPACE, UPPER, Characters
from playhead.llm.tasks import make_array_udf, tree_sum, make_text_udf
from playhead.runtime import materialize

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "sentence_mark_share",
    "short_word_share",
    "letterless_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)
THRESHOLD = 0.3

# Sentence-ending punctuation and other common prose punctuation. Any other mark counts as a symbol.
_SENTENCE_MARKS = ".!?。！？"
_PROSE_MARKS = ",;:'\"()-‘’“”«»–—、，"
_SENTENCE_MARK, _PROSE_MARK = 16, 32
_MAX_BROADCAST_LABELS = 1_000_000
_EXAMPLES_PER_TASK = 20_000
_CALIBRATION_STEPS = 200


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int = 0
    ) -> "FourierFeatures":
        """Sample ``n_features`` features for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(
            (statistics @ self.frequencies + self.phases).astype(np.float32)
        )
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over the features, with an isotonic calibration curve from scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        statistics = text_statistics(texts)
        scores = np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )
        return pa.array(
            np.where(statistics[:, STATISTICS.index("log_words")] > 0, scores, 0)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 5.0,
    ridge: float = 0.05,
) -> QualityModel:
    """Fit a quality model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Calibration uses
    leave-one-out scores, which ridge regression provides without refitting. If only one class is
    present, every non-blank text gets that class as its score; with no labels, it gets 0.5.
    """
    spark = docs.sparkSession
    labels = labels.select("doc_id", col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    if labels.count() <= _MAX_BROADCAST_LABELS:
        docs = docs.join(broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    statistics_udf = make_text_udf(spark, _statistics_column, "array<double>")
    examples = materialize(
        docs.select("doc_id", statistics_udf("text").alias("statistics")).join(
            labels, "doc_id"
        )
    )
    stddevs = (stddev_pop(col("statistics")[index]) for index in range(len(STATISTICS)))
    n_examples, *stddevs = examples.agg(count("*"), *map(zeroifnull, stddevs)).first()
    features = FourierFeatures.draw(
        bandwidth * np.maximum(np.round(stddevs, 9), 0.02), n_features
    )
    if not n_examples:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    equations = tree_sum(
        examples,
        partial(_normal_equations, features),
        tasks=1 + n_examples // _EXAMPLES_PER_TASK,
    )
    inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(len(equations)))
    weights = inverse @ equations[:, -1]

    leave_one_out_udf = make_array_udf(
        spark, partial(_leave_one_out_scores, features, weights, inverse), "double"
    )
    scored = examples.select(
        "quality", leave_one_out_udf("statistics", "quality").alias("score")
    )
    score_bins = scored.groupBy(floor(col("score") * _CALIBRATION_STEPS).alias("step"))
    bin_totals = score_bins.agg(count("*"), F.sum("score"), F.sum("quality")).collect()
    return QualityModel(
        features, weights, *fit_isotonic_curve(np.array(sorted(bin_totals))[:, 1:])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality (0 for null or blank text). No shuffle is needed."""
    return docs.withColumn(
        "score", make_text_udf(docs.sparkSession, model, "double")("text")
    )


def fit_isotonic_curve(bin_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on rows of (count, score sum, label sum), sorted by ascending score.

    Returns each pool's mean score and mean label.
    """
    pools = []
    for pool in bin_totals:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. No word lists are used, so they apply to any language."""
    characters = Characters.of(arrays.decode_utf8(texts))
    code_points = characters.codes
    classes = _build_char_class_table().take(characters.codes)
    starts, ends = arrays.find_true_runs(classes & SPACE == 0)
    word_hashes = arrays.span_hashes(code_points, starts, ends)
    text_word_offsets = np.searchsorted(starts, characters.bounds)
    trigram_hashes, text_trigram_offsets = arrays.ngram_hashes(
        word_hashes, text_word_offsets, 3
    )
    line_breaks = np.append(
        0, np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
    )
    line_breaks = line_breaks[arrays.run_start_mask(line_breaks)]
    line_hashes = arrays.span_hashes(word_hashes, line_breaks[:-1], line_breaks[1:])
    text_line_offsets = np.searchsorted(line_breaks, text_word_offsets)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, characters.bounds[:-1], dtype=np.int32)

    def match_ratio(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.diff(arrays.lengths_to_offsets(mask)[offsets]), np.diff(offsets)
        )

    def duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return match_ratio(
            ~arrays.run_start_mask(
                np.sort(
                    arrays.parent_indices(offsets) << 44 | (hashes >> 20).view(np.int64)
                )
            ),
            offsets,
        )

    n_words = np.diff(text_word_offsets)
    n_non_space = count_chars(classes != SPACE)
    n_letters = count_chars(classes & LETTER)
    columns = {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(_safe_ratio(n_non_space, n_words)),
        "log_words_per_line": np.log1p(
            _safe_ratio(n_words, np.diff(text_line_offsets))
        ),
        "letter_share": _safe_ratio(n_letters, n_non_space),
        "upper_case_share": _safe_ratio(
            count_chars(classes == LETTER | UPPER), n_letters
        ),
        "digit_share": _safe_ratio(count_chars(classes == DIGIT), n_non_space),
        "symbol_share": _safe_ratio(count_chars(classes == 0), n_non_space),
        "sentence_mark_share": _safe_ratio(
            count_chars(classes == _SENTENCE_MARK), n_non_space
        ),
        "short_word_share": match_ratio(ends - starts <= 3, text_word_offsets),
        "letterless_word_share": match_ratio(
            (classes[starts] | classes[(starts + ends - 1) // 2]) & LETTER == 0,
            text_word_offsets,
        ),
        "repeated_word_share": duplicate_ratio(word_hashes, text_word_offsets),
        "repeated_trigram_share": duplicate_ratio(trigram_hashes, text_trigram_offsets),
        "repeated_line_share": duplicate_ratio(line_hashes, text_line_offsets),
        "finished_line_share": match_ratio(
            classes[ends[line_breaks[1:] - 1] - 1] == _SENTENCE_MARK, text_line_offsets
        ),
    }
    return np.column_stack([columns[name] for name in STATISTICS])


@cache
def _build_char_class_table() -> np.ndarray:
    classes = arrays.character_classes().copy()
    classes[list(map(ord, _SENTENCE_MARKS))] = _SENTENCE_MARK
    classes[list(map(ord, _PROSE_MARKS))] = _PROSE_MARK
    return classes


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _statistics_column(texts: pa.Array) -> pa.Array:
    return arrays.matrix_to_lists(text_statistics(texts))


def _normal_equations(features: FourierFeatures, batch: pa.RecordBatch) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y], where Z is the batch's design matrix."""
    design = features(arrays.lists_to_matrix(batch["statistics"]))
    return np.column_stack([design.T @ design, design.T @ batch["quality"].to_numpy()])


def _leave_one_out_scores(
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
    statistics: pa.Array,
    labels: pa.Array,
) -> pa.Array:
    """Return each example's leave-one-out prediction, clipped to [-1, 2]."""
    design = features(arrays.lists_to_matrix(statistics))
    leverage = np.einsum("ij,ij->i", design @ inverse, design)
    return pa.array(
        np.clip(
            (design @ weights - leverage * labels.to_numpy()) / (1 - leverage), -1, 2
        )
    )
