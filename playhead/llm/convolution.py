"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from playhead.llm.arrays import (
    Characters,
    run_start_mask,
    decode_utf8,
    lengths_to_offsets,
    parent_indices,
)
from playhead.llm.tasks import iter_text_blocks

# Prior probability that a word is a marker of the positive class, and the odds ratio of such a word.
_MARKER_PRIOR, _MARKER_ODDS = 1e-4, 100
_POSITIONS_AT_ONCE = 2**16


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters. A word vector sums the embeddings of the full word and its prefixes of length ``stems``."""

    buckets: int = 2**17
    stems: tuple[int, ...] = (3, 5, 7)
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 2
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.01
    seed: int = 0


class ConvolutionalClassifier:
    """Text CNN with an embedding layer, filters of several widths, global max pooling and a logistic output.

    Each hash bucket is assigned to the most predictive word that maps to it and stores that word's
    hash, so a bucket collision never gives a harmless word the embedding of an offensive one.

    Max pooling backpropagates only to the argmax positions, so random initialization rarely finds the few
    informative words. The first embedding dimension is therefore initialized with a count-based evidence score.
    """

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        prior: float,
        settings: NetworkSettings,
    ) -> None:
        """Train on ``texts`` from both classes; ``prior`` is the positive rate in the target population."""
        self.settings = settings
        self.taps = max(settings.widths)
        rng = np.random.default_rng(settings.seed)
        hashed_blocks = [
            (block, *self._hashes(texts[block])) for block in iter_text_blocks(texts)
        ]
        self.holders, evidence, self_evidence = _assign_buckets(
            hashed_blocks, labels, settings.buckets
        )

        self.embeddings = rng.normal(
            0, 0.02, (settings.buckets + 1, settings.dimensions)
        ).astype(np.float32)
        self.embeddings[:, 0] = evidence
        self.embeddings[-1] = 0
        widths = np.repeat(
            sorted(settings.widths, reverse=True), settings.filters_per_width
        )
        self.reach = np.arange(self.taps)[:, None] < widths
        self.filters = rng.normal(
            0, 0.1, (self.taps, len(widths), settings.dimensions)
        ).astype(np.float32)
        self.filters[:, :, 0] = np.abs(self.filters[:, :, 0]) + 0.1
        self.filters *= self.reach[:, :, None]
        self.biases = np.zeros(len(widths))
        self.output = np.full(len(widths), 1 / len(widths))
        self.intercept = np.zeros(1)

        encoded = (self._rows(hashes, offsets) for _, hashes, offsets in hashed_blocks)
        documents = [
            rows[:, start:end]
            for rows, offsets in encoded
            for start, end in zip(offsets, offsets[1:])
        ]
        self._train(documents, labels, self_evidence, rng)
        self.intercept += np.log(
            prior / (1 - prior) * (1 - labels.mean()) / labels.mean()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the probability of the positive class for each text."""
        pooled = self._pool(*self._rows(*self._hashes(texts)))
        return pa.array(self._probability(np.maximum(pooled + self.biases, 0)))

    def _pool(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Max-pool each filter's responses per text, processing the input in bounded, overlapping windows."""
        pooled = np.full((len(offsets) - 1, len(self.biases)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _POSITIONS_AT_ONCE):
            end = min(start + _POSITIONS_AT_ONCE, offsets[-1])
            responses = self._convolve(
                self._embed(rows[:, start : end + self.taps - 1])
            )[:, : end - start]
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            window_max = np.maximum.reduceat(
                responses, (offsets[text_slice] - start).clip(0), axis=1
            ).T
            pooled[text_slice] = np.maximum(pooled[text_slice], window_max)
        return pooled

    def _hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = Characters.of(decode_utf8(texts)).word_hashes(
            self.settings.stems
        )
        return (
            hashes.astype(np.uint32) + np.arange(len(hashes), dtype=np.uint32)[:, None],
            offsets,
        )

    def _rows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding row indices and offsets, left-padding each text so no filter spans two texts."""
        pad_index = self.settings.buckets
        padding = self.taps
        buckets = hashes % np.uint32(pad_index)
        rows = np.where(
            self.holders.take(buckets) == hashes, buckets, np.uint32(pad_index)
        )
        return np.insert(
            rows, np.repeat(offsets[:-1], padding), pad_index, axis=1
        ), lengths_to_offsets(np.diff(offsets) + padding)

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        vectors = np.zeros(
            (rows.shape[1] + self.taps - 1, self.settings.dimensions), np.float32
        )
        for feature_ids in rows:
            vectors[: len(feature_ids)] += self.embeddings.take(feature_ids, axis=0)
        return vectors

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each filter's response at each position; filters are ordered widest first."""
        n_positions = len(vectors) - self.taps + 1
        responses = self.filters[0] @ vectors[:n_positions].T
        for tap in range(1, self.taps):
            n_active = self.reach[tap].sum()
            responses[:n_active] += (
                self.filters[tap, :n_active] @ vectors[tap : tap + n_positions].T
            )
        return responses

    def _probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(features @ self.output + self.intercept)

    def _train(
        self,
        documents: list,
        labels: np.ndarray,
        self_evidence: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train the dense weights with Adam and the embeddings with sparse SGD updates."""
        settings = self.settings
        weights = [self.filters, self.biases, self.output, self.intercept]
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        n_steps = max(
            settings.min_steps, settings.epochs * len(documents) // settings.batch_size
        )
        for step in range(1, n_steps + 1):
            batch = rng.integers(len(documents), size=settings.batch_size)
            grads, rows, embedding_grads = self._gradients(
                [documents[i] for i in batch], labels[batch], self_evidence
            )
            for feature_ids in rows:
                np.subtract.at(
                    self.embeddings,
                    feature_ids,
                    settings.embedding_rate * embedding_grads,
                )
            self.embeddings[-1] = 0
            step_size = (
                2
                * settings.learning_rate
                * (1 - step / n_steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for weight, grad, m, v in zip(
                weights, grads, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-6)

    def _gradients(
        self, documents: list, labels: np.ndarray, self_evidence: np.ndarray
    ) -> tuple:
        """Return the dense weights' log-loss gradients, the embedding rows selected by pooling, and their gradients."""
        rows = np.hstack(documents)
        offsets = lengths_to_offsets([document.shape[1] for document in documents])
        vectors = self._embed(rows)
        # Subtract each text's own contribution to the evidence to prevent label leakage through rare words.
        vectors[: offsets[-1], 0] -= self_evidence[
            labels[parent_indices(offsets)], rows
        ].sum(axis=0)
        responses = self._convolve(vectors)
        max_positions = np.array(
            [
                start + responses[:, start:end].argmax(axis=1)
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        features = np.maximum(
            responses[np.arange(len(responses)), max_positions] + self.biases, 0
        )
        errors = self._probability(features) - labels
        response_grads = errors[:, None] * self.output * (features > 0)
        windows = max_positions + np.arange(self.taps)[:, None, None]
        filter_grads = (
            np.einsum("df,tdfe->tfe", response_grads, vectors[windows])
            * self.reach[:, :, None]
        )
        embedding_grads = np.einsum(
            "df,tfe->tdfe", response_grads, self.filters
        ).astype(np.float32)
        active_rows = rows.take(windows, axis=1, mode="wrap")
        return (
            [filter_grads, response_grads.sum(axis=0), errors @ features, errors.sum()],
            active_rows,
            embedding_grads,
        )


def _assign_buckets(
    hashed_blocks: list, labels: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bucket's word hash, its evidence, and one negative or positive text's contribution to that evidence."""
    occurrences = []
    for block, hashes, offsets in hashed_blocks:
        pairs = np.sort(parent_indices(offsets) << 32 | hashes, axis=None)
        pairs = pairs[run_start_mask(pairs)]
        occurrences.append((pairs & 0xFFFFFFFF) << 1 | labels[block][pairs >> 32])
    occurrences = np.concatenate(occurrences)
    occurrences.sort()
    starts = np.flatnonzero(run_start_mask(occurrences >> 1))
    hashes = occurrences[starts] >> 1
    doc_counts = np.diff(starts, append=len(occurrences))
    positives = np.diff(
        lengths_to_offsets(occurrences & 1)[np.append(starts, len(occurrences))]
    )
    score = partial(_marker_evidence, (positives.sum() + 1) / (doc_counts.sum() + 2))

    order = np.lexsort(
        [
            -doc_counts,
            -score(positives, doc_counts - positives).round(1),
            hashes % buckets,
        ]
    )
    order = order[run_start_mask(hashes[order] % buckets)]
    bucket_ids, positives, negatives = (
        hashes[order] % buckets,
        positives[order],
        (doc_counts - positives)[order],
    )
    bucket_hashes = np.zeros(buckets, np.uint32)
    evidence = np.zeros(buckets + 1)
    self_evidence = np.zeros((2, buckets + 1))
    bucket_hashes[bucket_ids], evidence[bucket_ids] = hashes[order], score(
        positives, negatives
    )
    self_evidence[:, bucket_ids] = evidence[bucket_ids] - [
        score(positives, negatives - 1),
        score(positives - 1, negatives),
    ]
    return bucket_hashes, evidence, self_evidence


def _marker_evidence(
    share: float, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Score how strongly each word indicates the positive class, given its document count in each class.

    ``share`` is the positive rate among texts containing an ordinary word; a marker word has much higher
    odds. Markers have a low prior, so words that correlate with a class by chance score close to zero.
    """
    marker_rate = 1 / (1 + (1 - share) / (share * _MARKER_ODDS))
    log_bayes_factor = positives.clip(0) * np.log(marker_rate / share) + negatives.clip(
        0
    ) * np.log((1 - marker_rate) / (1 - share))
    return np.log(_MARKER_ODDS) * _sigmoid(log_bayes_factor + np.log(_MARKER_PRIOR))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
