"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every character n-gram of length ``gram`` is hashed, and the minimum of each ``window`` consecutive
hashes is selected, taking the rightmost on a tie. Two texts with a common substring of ``gram + window - 1``
characters are therefore guaranteed to share a selected hash, and its positions locate the match.

A fingerprint lists the selected hashes in text order. Each entry is a 40-bit hash and a 32-bit position
in code points, encoded as twelve Base64 characters. Empty or null text has an empty fingerprint; any
other text too short for a full n-gram or window has exactly one entry.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    lit,
    regexp_extract_all,
    struct,
    transform,
    unbase64,
)

from playhead.functions.columns import ColumnOrName
from playhead.llm.arrays import run_start_mask, decode_utf8, span_hashes, struct_array
from playhead.llm.tasks import make_text_udf, expand_struct

_HASH_BYTES, _POSITION_BYTES = 5, 4
# A key's low bits hold the inverted position, so that the smallest key is the rightmost minimum hash.
_POSITION_BITS = 64 - 8 * _HASH_BYTES
_POSITION_MASK = np.uint64(2**_POSITION_BITS - 1)
_WINDOWS_AT_ONCE = 2**16


@dataclass(frozen=True)
class WinnowingSettings:
    """Winnowing parameters. The defaults ignore matches under 16 characters and detect all of 50 or more."""

    gram: int = 16
    window: int = 35

    def __post_init__(self) -> None:
        if self.gram < 1 or not 1 <= self.window <= _WINDOWS_AT_ONCE:
            raise ValueError(
                f"gram must be positive and window between 1 and {_WINDOWS_AT_ONCE}"
            )

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes that winnowing selects from ``text`` and their positions."""
        if not text:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        gram = min(self.gram, len(text))
        window = min(self.window, len(text) - gram + 1)
        overlap = gram + window - 2
        hashes = []
        positions = []
        for start in range(0, len(text) - overlap, _WINDOWS_AT_ONCE):
            keys = _window_minima(
                text[start : start + _WINDOWS_AT_ONCE + overlap], gram, window
            )
            hashes.append(keys >> _POSITION_BITS)
            positions.append(start + (~keys & _POSITION_MASK))
        hashes = np.concatenate(hashes)
        positions = np.concatenate(positions)
        distinct_mask = run_start_mask(positions)
        return hashes[distinct_mask], positions[distinct_mask]


def fingerprint_texts(
    docs: DataFrame,
    against: Sequence[str] = (),
    winnowing: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with each text column in ``against``.

    Each compared column adds ``<column>_fingerprint`` and ``near_<column>``, the Jaccard similarity of
    the two sets of selected hashes. Identical texts score 1, even if empty. Does not shuffle.
    """
    fields = [
        "fingerprint string",
        *(f"`{name}_fingerprint` string, `near_{name}` double" for name in against),
    ]
    compare_udf = make_text_udf(
        docs.sparkSession,
        partial(_compare_fingerprints, winnowing, against),
        ", ".join(fields),
    )
    return expand_struct(docs, compare_udf("text", *against))


def marks(fingerprint: ColumnOrName) -> Column:
    """Decode a fingerprint into an array of ``hash`` and ``position`` structs. Join on ``hash`` to locate matches."""

    def decode_entry(entry: Column) -> Column:
        hex_digits = F.hex(unbase64(entry))
        parts = {
            "hash": hex_digits.substr(1, 2 * _HASH_BYTES),
            "position": F.right(hex_digits, lit(2 * _POSITION_BYTES)),
        }
        return struct(
            *(
                conv(part, 16, 10).cast("long").alias(name)
                for name, part in parts.items()
            )
        )

    return transform(regexp_extract_all(fingerprint, lit(".{12}"), 0), decode_entry)


def _window_minima(text: str, gram: int, window: int) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    n_grams = len(code_points) - gram + 1
    keys = (
        span_hashes(code_points, slice(n_grams), slice(gram, None)) | _POSITION_MASK
    ) - np.arange(n_grams, dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys[run_start_mask(keys)]


def _compare_fingerprints(
    winnowing: WinnowingSettings,
    names: Sequence[str],
    texts: pa.Array,
    *others: pa.Array,
) -> pa.Array:
    @cache
    def compute_fingerprint(text: str) -> tuple[str, set[int]]:
        hashes, positions = winnowing.select(text)
        raw_bytes = np.stack([hashes, positions], axis=1).astype(">u8").view(np.uint8)
        packed = np.hstack(
            [raw_bytes[:, 8 - _HASH_BYTES : 8], raw_bytes[:, -_POSITION_BYTES:]]
        )
        return base64.b64encode(packed.tobytes()).decode(), set(hashes.tolist())

    fingerprints, hash_sets = zip(*map(compute_fingerprint, decode_utf8(texts)))
    fields = {"fingerprint": pa.array(fingerprints)}
    for name, other in zip(names, others, strict=True):
        fingerprints, other_hash_sets = zip(
            *map(compute_fingerprint, decode_utf8(other))
        )
        fields[f"{name}_fingerprint"] = pa.array(fingerprints)
        fields[f"near_{name}"] = pa.array(
            map(_jaccard, hash_sets, other_hash_sets), pa.float64()
        )
    return struct_array(**fields)


def _jaccard(left: set[int], right: set[int]) -> float:
    intersection_size = len(left & right)
    return (
        intersection_size / (len(left) + len(right) - intersection_size)
        if left or right
        else 1.0
    )
