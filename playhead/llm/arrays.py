"""Flat NumPy representations of texts and ragged lists, for vectorized processing of row batches."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

LETTER, UPPER, DIGIT, SPACE = 1, 2, 4, 8

# The rolling hash base, its inverse modulo 2 ** 64, and the number of precomputed powers of each.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_HASH_BASE, -1, 2**64)
_STRIDE = 2**19


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start


def positions_in_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(sorted_values))
    return indices - np.maximum.accumulate(
        np.where(run_start_mask(sorted_values), indices, 0)
    )


def pad_lists(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the lists as matrix rows, truncated or zero-padded to ``width``."""
    indices = offsets[:-1, None] + np.arange(width)
    return values.take(indices, mode="clip") * (indices < offsets[1:, None])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def slice_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each span, using prefix sums for constant time per span."""
    powers = _powers(_HASH_BASE)
    inverse_powers = _powers(_INVERSE)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.add(symbols, np.uint64(1), out=sums[1:])
    for offset in range(0, len(symbols), _STRIDE):
        terms = sums[1 + offset : 1 + offset + _STRIDE]
        terms *= powers[: len(terms)]
        if offset:
            terms *= np.uint64(pow(_HASH_BASE, offset, 2**64))
    np.cumsum(sums, out=sums)
    sums = sums[ends] - sums[starts]
    if len(symbols) >= _STRIDE:
        stride_indices, starts = np.divmod(np.r_[starts], _STRIDE)
        sums *= (
            inverse_powers[-1]
            ** np.arange(1 + len(symbols) // _STRIDE, dtype=np.uint64)
        )[stride_indices]
    sums *= inverse_powers[starts]
    return mix64(sums)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-list offsets; a non-empty list shorter than ``width`` yields one n-gram."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    ngram_offsets = lengths_to_offsets(counts)
    starts = np.arange(ngram_offsets[-1]) + np.repeat(
        offsets[:-1] - ngram_offsets[:-1], counts
    )
    return (
        span_hashes(
            hashes, starts, starts + np.repeat(np.minimum(lengths, width), counts)
        ),
        ngram_offsets,
    )


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values to strings, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    _, offsets_buffer, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array and the offsets of its lists."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert one or more equal-length numeric lists to the rows of a float64 matrix."""
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table of ``LETTER``, ``UPPER``, ``DIGIT`` and ``SPACE`` bit flags by code point."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    predicates = {
        LETTER: np.char.isalpha,
        UPPER: np.char.isupper,
        DIGIT: np.char.isdigit,
        SPACE: np.char.isspace,
    }
    return sum(
        predicate(characters).astype(np.uint8) * flag
        for flag, predicate in predicates.items()
    )


@cache
def _build_folding_table() -> np.ndarray:
    classes = character_classes()
    table = np.where(
        classes & (LETTER | DIGIT),
        np.arange(len(classes), dtype=np.uint32),
        np.uint32(0),
    )
    for code_point in np.flatnonzero(classes == LETTER | UPPER):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_STRIDE, base, np.uint64))


@dataclass(frozen=True)
class Characters:
    """Concatenated code points of newline-terminated texts, with per-text offsets in ``bounds``."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        """Build an instance by concatenating ``texts``."""
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        return cls(codes, lengths_to_offsets([len(text) + 1 for text in texts]))

    def folded(self) -> np.ndarray:
        """Return the code points with letters lowercased, digits unchanged and everything else set to 0."""
        return _build_folding_table().take(self.codes)

    def word_hashes(
        self, stem_lengths: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return case-folded word hashes (one row for full words, one per stem length) and per-text offsets."""
        folded = self.folded()
        starts, ends = find_true_runs(folded > 0)
        hashes = np.empty((1 + len(stem_lengths), len(starts)), np.uint64)
        for chunk in slice_by_size(np.diff(ends, prepend=0), _STRIDE - 1):
            offset = starts[chunk.start]
            word_starts, word_ends = starts[chunk] - offset, ends[chunk] - offset
            span_ends = np.stack(
                [
                    word_ends,
                    *(
                        np.minimum(word_ends, word_starts + length)
                        for length in stem_lengths
                    ),
                ]
            )
            hashes[:, chunk] = span_hashes(
                folded[offset : offset + word_ends[-1]], word_starts, span_ends
            )
        return hashes, np.searchsorted(starts, self.bounds)
