"""Soft domain classification using naive Bayes over hashed words, with temperature-scaled posteriors."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playhead.llm.arrays import (
    Characters,
    decode_utf8,
    matrix_to_lists,
    parent_indices,
    struct_array,
)
from playhead.llm.examples import draw, stratified_sample
from playhead.llm.tasks import tree_sum, iter_text_blocks, make_text_udf, expand_struct

UNKNOWN = "unknown"

_SHARPNESS_CHOICES = np.append(0, np.geomspace(0.01, 4, 20))
_TRAINING_TASKS = 6


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes domain classifier. ``log_rates`` has one row per domain and one column per hash bucket.

    Words are not independent, so plain naive Bayes is overconfident. The log likelihood is therefore divided
    by the square root of the word count and multiplied by a fitted ``sharpness`` (inverse temperature).
    """

    domains: list[str]
    log_priors: np.ndarray
    log_rates: np.ndarray
    sharpness: float = 1.0

    def __call__(self, texts: pa.Array) -> pa.Array:
        n_tokens, evidence = self.evidence(texts)
        return struct_array(
            n_tokens=n_tokens,
            posteriors=matrix_to_lists(np.exp(self.log_posteriors(evidence))),
        )

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and its scaled log likelihood under each domain."""
        buckets, offsets = _word_buckets(texts, self.log_rates.shape[1])
        text_indices = parent_indices(offsets)
        lengths = np.diff(offsets)
        log_likelihoods = np.column_stack(
            [
                np.bincount(text_indices, rates.take(buckets), len(texts))
                for rates in self.log_rates
            ]
        )
        return lengths, log_likelihoods / np.sqrt(np.maximum(lengths, 1))[:, None]

    def log_posteriors(self, evidence: np.ndarray) -> np.ndarray:
        """Return the log posterior of each domain, which equals the log prior when the evidence is zero."""
        logits = self.log_priors + self.sharpness * evidence
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def fit_domains(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000, buckets: int = 2**16
) -> DomainModel:
    """Train on at most ``max_examples`` texts; ``labels`` has two columns, a document ID and its domain.

    Word counts come from 80% of the examples, and the other 20% are held out to tune ``sharpness``.
    If there are no labels, the model has a single domain, ``unknown``.
    """
    labels = labels.toDF("doc_id", "label").select(
        "doc_id", col("label").cast("string")
    )
    sample_df, label_counts = stratified_sample(docs, labels, max_examples)
    domains = list(label_counts) or [UNKNOWN]
    domain_counts = np.array(list(label_counts.values()) or [1])
    is_validation = draw("sharpness", "text") < 0.2

    counts = np.full((len(domains), buckets), 0.5)
    counts += tree_sum(
        sample_df.filter(~is_validation),
        partial(_word_counts, domains, buckets),
        _TRAINING_TASKS,
    )
    log_rates = np.log(counts / counts.sum(axis=1, keepdims=True))
    model = DomainModel(
        domains,
        np.zeros(len(domains)),
        (log_rates - log_rates.mean(axis=0)).astype(np.float32),
    )

    losses = tree_sum(
        sample_df.filter(is_validation), partial(_log_losses, model), _TRAINING_TASKS
    )
    sharpness = (
        _SHARPNESS_CHOICES[np.argmin(losses)] if np.any(losses) else model.sharpness
    )
    return replace(
        model,
        log_priors=np.log(domain_counts / domain_counts.sum()),
        sharpness=sharpness,
    )


def with_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``n_tokens`` (the number of alphanumeric tokens) and ``posteriors`` (in ``model.domains`` order)."""
    return expand_struct(
        docs,
        make_text_udf(
            docs.sparkSession, model, "n_tokens long, posteriors array<double>"
        )("text"),
    )


def _word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    (hashes,), offsets = Characters.of(decode_utf8(texts)).word_hashes()
    return (hashes % np.uint64(buckets)).view(np.int64), offsets


def _encode_labels(domains: list[str], batch: pa.RecordBatch) -> np.ndarray:
    return np.array([domains.index(label) for label in batch["label"].to_pylist()])


def _word_counts(domains: list[str], buckets: int, batch: pa.RecordBatch) -> np.ndarray:
    counts = np.zeros((len(domains), buckets), np.int32)
    classes = _encode_labels(domains, batch)
    for block in iter_text_blocks(batch["text"]):
        bucket_ids, offsets = _word_buckets(batch["text"][block], buckets)
        np.add.at(
            counts.ravel(),
            classes[block][parent_indices(offsets)] * buckets + bucket_ids,
            np.int32(1),
        )
    return counts


def _log_losses(model: DomainModel, batch: pa.RecordBatch) -> np.ndarray:
    evidence = np.vstack(
        [
            model.evidence(batch["text"][block])[1]
            for block in iter_text_blocks(batch["text"])
        ]
    )
    label_indices = np.arange(batch.num_rows), _encode_labels(model.domains, batch)
    candidates = (
        replace(model, sharpness=sharpness) for sharpness in _SHARPNESS_CHOICES
    )
    return np.array(
        [
            -candidate.log_posteriors(evidence)[label_indices].sum()
            for candidate in candidates
        ]
    )
