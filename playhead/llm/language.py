"""Language identification by kernel ridge regression with a string kernel.

The kernel of two texts is the number of character n-grams they share, over all lengths up to
``longest``, normalized so that self-similarity is 1. The full kernel matrix is approximated from a few
hundred landmark texts (the Nystrom method), and a one-vs-rest regression is fitted per language.

Binary presence features saturate on long texts, which contain almost every n-gram. Texts are
therefore split into passages, and the kernel of two texts is the mean over their passages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, posexplode, size, try_divide

from playhead.llm import arrays
from playhead.llm.arrays import LETTER, Characters
from playhead.llm.examples import stratified_sample, lookup_value
from playhead.llm.tasks import tree_sum, make_text_udf, expand_struct
from playhead.runtime import materialize

UNDETERMINED = "und"

_PASSAGES_PER_TASK = 2000
_ROWS_PER_BATCH = 128
# Outputs sum to about 1 for a known language. A sum below this suggests an unknown one and lowers the score.
_MIN_SUPPORT = 0.75


@dataclass(frozen=True)
class SpectrumFeaturizer:
    """Hash a passage's n-grams into ``2 ** bits`` binary features, ignoring case and punctuation."""

    longest: int = 4
    bits: int = 15
    passage_length: int = 2048

    def passages(self, texts: pa.Array) -> tuple[Iterator[Characters], np.ndarray]:
        """Split texts into passages, returning batches of bounded size and each text's passage offsets."""
        passages_by_text = list(map(self._cut, arrays.decode_utf8(texts)))
        all_passages = list(chain.from_iterable(passages_by_text))
        batches = (
            Characters.of(all_passages[start : start + _ROWS_PER_BATCH])
            for start in range(0, len(all_passages), _ROWS_PER_BATCH)
        )
        return batches, arrays.lengths_to_offsets(list(map(len, passages_by_text)))

    def presence(self, characters: Characters) -> np.ndarray:
        """Return a binary n-gram presence matrix with one row per passage."""
        n_chars = len(characters.codes)
        lengths = np.diff(characters.bounds)
        symbols = np.pad(characters.folded(), (0, self.longest)) + np.uint32(1)
        features = np.zeros((len(lengths), 2**self.bits), np.uint8)
        row_offsets = np.repeat(np.arange(len(lengths)) << self.bits, lengths)
        hashes = np.zeros(n_chars, np.uint32)
        for shift in range(self.longest):
            hashes ^= hashes >> 15
            hashes += symbols[shift : shift + n_chars]
            hashes *= np.uint32(0x9E3779B1)
            features.ravel()[row_offsets + (hashes >> (32 - self.bits))] = 1
        return features

    def packed(self, texts: pa.Array) -> pa.Array:
        """Return the bit-packed :meth:`presence` rows of each text's passages."""
        batches, offsets = self.passages(texts)
        packed_bits = np.vstack(
            [np.packbits(self.presence(batch), axis=1) for batch in batches]
        )
        rows = arrays.binary_array(
            packed_bits.ravel(), np.arange(len(packed_bits) + 1) * packed_bits.shape[1]
        )
        return arrays.list_array(rows.cast(pa.binary()), offsets)

    def _cut(self, text: str) -> list[str]:
        """Split text into equal passages, overlapped so no n-gram is lost and left-padded so none spans two."""
        n_passages = max(1, math.ceil(len(text) / self.passage_length))
        overlap = self.longest - 1
        boundaries = (len(text) * i // n_passages for i in range(n_passages + 1))
        return [
            " " * overlap + text[start : end + overlap]
            for start, end in pairwise(boundaries)
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the landmark matrix times the dual coefficients, so one matrix product scores a batch.
    """

    spectrum: SpectrumFeaturizer
    languages: list[str]
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        batches, offsets = self.spectrum.passages(texts)
        outputs, letter_counts = map(
            np.concatenate, zip(*map(self._score_passages, batches))
        )
        total_letters = np.add.reduceat(letter_counts, offsets[:-1])
        outputs = (
            np.add.reduceat(outputs * letter_counts[:, None], offsets[:-1])
            / total_letters.clip(1)[:, None]
        )
        predictions = np.where(
            total_letters > 0,
            np.array(self.languages)[outputs.argmax(axis=1)],
            UNDETERMINED,
        )
        support = outputs.clip(0)
        confidence = support.max(axis=1) / support.sum(axis=1).clip(_MIN_SUPPORT)
        return arrays.struct_array(
            lang_pred=predictions,
            score=np.where(predictions == UNDETERMINED, 0, confidence),
        )

    def _score_passages(self, passages: Characters) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's per-language outputs and letter count."""
        features = self.spectrum.presence(passages)
        norms = np.sqrt([np.count_nonzero(row) for row in features])
        is_letter = arrays.character_classes().take(passages.codes) & LETTER
        letter_counts = np.add.reduceat(is_letter, passages.bounds[:-1], dtype=np.int64)
        return (
            features.astype(np.float32) @ self.weights / norms[:, None],
            letter_counts,
        )


def fit_languages(
    docs: DataFrame,
    max_examples: int = 10_000,
    landmarks: int = 384,
    ridge: float = 0.03,
    featurizer: SpectrumFeaturizer = SpectrumFeaturizer(),
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` texts labelled with ``lang``, sampled evenly across languages.

    Each text's weight is split among its passages. With no labelled texts, the model always predicts ``und``.
    """
    sample, _ = stratified_sample(docs, docs.select("doc_id", "lang"), max_examples)
    sample = sample.withColumn(
        "passages",
        make_text_udf(docs.sparkSession, featurizer.packed, "array<binary>")("text"),
    )
    weight = (1 / size("passages")).alias("weight")
    passage = posexplode("passages").alias("place", "grams")
    sample = materialize(
        sample.select("label", "draw", weight, "passages").select(
            "label", "draw", "weight", passage
        )
    )
    is_first_passage = col("place") == 0
    label_stats = sorted(
        sample.groupBy("label")
        .agg(F.max("draw"), count_if(is_first_passage), F.count("*"))
        .collect()
    )
    if not label_stats:
        return LanguageModel(
            featurizer, [UNDETERMINED], np.zeros((2**featurizer.bits, 1), np.float32)
        )
    languages, max_draws, text_counts, passage_counts = map(list, zip(*label_stats))

    # draw / spacing approximates a row's rank within its language, so landmarks are picked round-robin.
    spacing = {
        language: max_draw / count
        for language, max_draw, count in zip(languages, max_draws, text_counts)
    }
    candidates = sample.filter(is_first_passage).orderBy(
        try_divide("draw", lookup_value(spacing, "label")), "label"
    )
    anchors = candidates.limit(landmarks).toArrow()["grams"].combine_chunks()
    equations_fn = partial(
        _normal_equations, docs.sparkSession.sparkContext.broadcast(anchors), languages
    )
    equations = tree_sum(
        sample, equations_fn, tasks=1 + sum(passage_counts) // _PASSAGES_PER_TASK
    )

    basis = _to_unit_vectors(anchors)
    system_matrix = equations[:, : len(basis)] + ridge * (
        basis @ basis.T + 1e-3 * np.eye(len(basis))
    )
    coefficients = np.linalg.solve(system_matrix, equations[:, len(basis) :])
    return LanguageModel(
        featurizer, languages, basis.T @ coefficients.astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its confidence ``score``, without a shuffle.

    The score is the top language's share of the outputs, and is low for mixed or unknown languages.
    Passages are weighted by letter count. Text that is null or has no letters gets ``und`` with
    score 0. Ties are broken alphabetically.
    """
    return expand_struct(
        docs,
        make_text_udf(docs.sparkSession, model, "lang_pred string, score double")(
            "text"
        ),
    )


def _to_unit_vectors(packed_ngrams: pa.Array) -> np.ndarray:
    vectors = (
        np.unpackbits(arrays.flatten_binary(packed_ngrams)[0])
        .reshape(len(packed_ngrams), -1)
        .astype(np.float32)
    )
    vectors /= np.sqrt(vectors.sum(axis=1, keepdims=True))
    return vectors


def _normal_equations(
    anchors: Broadcast, languages: list[str], batch: pa.RecordBatch
) -> np.ndarray:
    """Return ``[K'WK | K'WY]`` for the batch-to-landmark kernel K, sample weights W and one-hot labels Y."""
    basis = _to_unit_vectors(anchors.value)
    starts = range(0, batch.num_rows, _ROWS_PER_BATCH)
    kernel = np.vstack(
        [
            _to_unit_vectors(batch["grams"][start : start + _ROWS_PER_BATCH]) @ basis.T
            for start in starts
        ],
        dtype=float,
    )
    targets = batch["label"].to_numpy(False)[:, None] == np.array(languages, object)
    return (kernel.T * batch["weight"].to_numpy()) @ np.hstack([kernel, targets])
