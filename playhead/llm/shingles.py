"""Hashed word-shingle sets for documents, and a prefilter for sets that cannot have a near-duplicate."""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from playhead.llm import arrays
from playhead.llm.tasks import (
    Batches,
    map_batches,
    iter_text_blocks,
    make_text_udf,
    utf8,
    expand_struct,
)
from playhead.runtime import materialize_and_reset_stats, get_shuffle_partitions

HASH_BITS = 56

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Long regular patterns can collide under a rolling hash, so longer words are hashed individually with xxHash.
_MAX_ROLLING_HASH_WORD_BYTES = 64

_BYTES_PER_BUCKET = 2**25
_SHINGLES_PER_BATCH = 2**19
_NO_OWNER = np.iinfo(np.int64).min
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "holders": pa.binary(),
    }
)


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Add ``shingles``, the sorted hashes of each text's distinct shingles, and their ``digest``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    shingle_udf = make_text_udf(
        docs.sparkSession,
        partial(_shingle_column, width),
        "shingles array<long>, digest binary",
    )
    return expand_struct(docs, shingle_udf("text"))


def profile_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``digest`` and ``n_shingles`` per ``doc_id``, and whether it provably has no near-duplicate (``apart``).

    If more than ``100 - percent`` percent of a set's shingles are unique to it, it cannot reach the
    similarity threshold with any other set. Checking part of the hash range across all documents is
    enough to prove this for most of them. The rest go through the full join, so no matches are lost.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), utf8("text").alias("text")).dropna()
    (total_bytes,) = texts.agg(zeroifnull(F.sum(length("text")))).first()
    buckets = max(
        4 * get_shuffle_partitions(spark), math.ceil(total_bytes / _BYTES_PER_BUCKET)
    )
    cutoff = 2 * (100 - percent) * 2**HASH_BITS // 100
    profile_fn = partial(_profile_batches, width, cutoff, buckets)
    profile_rows = materialize_and_reset_stats(
        map_batches(texts, profile_fn, from_arrow_schema(_PROFILE_SCHEMA))
    )

    bucket_rows = profile_rows.select("bucket", "keys", "holders").dropna()
    unique_counts = bucket_rows.groupBy("bucket").applyInArrow(
        _count_unique_shingles, "doc_id long, private long"
    )
    doc_rows = profile_rows.select(
        "doc_id", struct("digest", "n_shingles").alias("set")
    ).dropna()
    totals = (
        doc_rows.unionByName(
            unique_counts.groupBy("doc_id").agg(F.sum("private").alias("private")),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            F.min("set").alias("set"),
            count("set").alias("rows"),
            zeroifnull(F.sum("private")).alias("private"),
        )
    )
    is_isolated = (col("rows") == 1) & (
        100 * col("private") > (100 - percent) * col("set.n_shingles")
    )
    return totals.select("doc_id", "set.*", is_isolated.alias("apart"))


def _shingle_sets(width: int, texts: pa.Array) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join([*(raw_texts := texts.to_pylist()), b""]), np.uint8)
    starts, ends = arrays.find_true_runs(_IS_WORD_BYTE.take(data))
    data = _LOWER_CASE.take(data)
    word_hashes = arrays.span_hashes(data, starts, ends)
    for i in np.flatnonzero(ends - starts > _MAX_ROLLING_HASH_WORD_BYTES):
        word_hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    text_word_offsets = np.searchsorted(
        starts, arrays.lengths_to_offsets([len(text) + 1 for text in raw_texts])
    )
    hashes, offsets = arrays.ngram_hashes(word_hashes, text_word_offsets, width)
    hashes = (hashes >> (64 - HASH_BITS)).view(np.int64)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in pairwise(offsets.tolist())
    )
    return [shingles[arrays.run_start_mask(shingles)] for shingles in sorted_hashes]


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def _shingle_column(width: int, texts: pa.Array) -> pa.Array:
    sets = _shingle_sets(width, texts)
    shingles = arrays.list_array(
        np.concatenate(sets), arrays.lengths_to_offsets(list(map(len, sets)))
    )
    return arrays.struct_array(shingles=shingles, digest=_digests(sets))


def _profile_batches(
    width: int, cutoff: int, buckets: int, batches: Batches
) -> Batches:
    """In a single pass, yield one row per document plus bucketed rows of the shingle hashes below ``cutoff``."""
    doc_ids, shingle_buffer, buffer_size = [], [], 0
    for batch in batches:
        sets = [
            shingles
            for block in iter_text_blocks(batch["text"])
            for shingles in _shingle_sets(width, batch["text"][block])
        ]
        yield _build_profile_batch(
            doc_id=batch["doc_id"],
            digest=_digests(sets),
            n_shingles=list(map(len, sets)),
        )
        sampled_sets = [
            shingles[: shingles.searchsorted(cutoff)].copy() for shingles in sets
        ]
        doc_ids += batch["doc_id"].to_pylist()
        shingle_buffer += sampled_sets
        buffer_size += sum(map(len, sampled_sets)) + len(sampled_sets)
        if buffer_size >= _SHINGLES_PER_BATCH:
            yield _pack_shingle_buckets(doc_ids, shingle_buffer, buckets)
            doc_ids, shingle_buffer, buffer_size = [], [], 0
    if doc_ids:
        yield _pack_shingle_buckets(doc_ids, shingle_buffer, buckets)


def _pack_shingle_buckets(
    doc_ids: list[int], shingles: list[np.ndarray], buckets: int
) -> pa.RecordBatch:
    """Pack shingles into one row per bucket, deduplicating before the shuffle so frequent ones cannot cause skew.

    Shingles have 32-bit keys within a bucket; a collision can only make a unique shingle appear shared.
    """
    hashes = np.concatenate(shingles)
    owner_ids = np.repeat(doc_ids, list(map(len, shingles)))
    keys, owner_ids = _find_unique_owners(hashes % (buckets << 32), owner_ids)
    starts = np.flatnonzero(arrays.run_start_mask(keys >> 32))
    offsets = np.append(starts, len(keys))
    return _build_profile_batch(
        bucket=keys[starts] >> 32,
        keys=arrays.binary_array(keys.astype(np.uint32), offsets),
        holders=arrays.binary_array(owner_ids, offsets),
    )


def _find_unique_owners(
    keys: np.ndarray, owner_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their owners, using ``_NO_OWNER`` for keys that occur more than once."""
    order = np.argsort(keys)
    starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
    return keys[order[starts]], np.where(
        np.diff(starts, append=len(keys)) == 1, owner_ids[order[starts]], _NO_OWNER
    )


def _count_unique_shingles(bucket: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(bucket["keys"].to_pylist()), np.uint32)
    _, owner_ids = _find_unique_owners(
        keys, np.frombuffer(b"".join(bucket["holders"].to_pylist()), np.int64)
    )
    doc_ids, counts = np.unique(owner_ids[owner_ids != _NO_OWNER], return_counts=True)
    return pa.table({"doc_id": doc_ids, "private": counts})


def _build_profile_batch(**columns: object) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    all_columns = [
        columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in _PROFILE_SCHEMA
    ]
    return pa.record_batch(all_columns, names=_PROFILE_SCHEMA.names).cast(
        _PROFILE_SCHEMA
    )
