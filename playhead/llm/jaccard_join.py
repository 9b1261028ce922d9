"""Exact Jaccard similarity self-join on document shingles, using prefix filtering and tries.

1. A profiling pass deduplicates identical shingle sets and prunes those that provably match no other.
2. The remaining shingles are sorted by global frequency, rarest first. A shingle unique to one set only
   counts towards that set's size. Sets with the same size and shared shingles form one *family*.
3. Families are partitioned into blocks of bounded size, with similar families together. Each family probes
   only the blocks that share one of its prefix (rarest) shingles, a necessary condition for a match.
4. Each block is indexed as a trie and probed in batches; heavily probed blocks are salted across tasks.
   Tasks emit link counts and a spanning forest, so near-duplicate clusters never expand into all pairs.

The ``resident`` column marks the build side of a block, and ``visitor`` marks the probe side.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from playhead.llm.arrays import slice_by_size, flatten_lists
from playhead.llm.set_trie import OrderedSets, SetTrie
from playhead.llm.shingles import HASH_BITS, profile_shingle_sets, with_shingles
from playhead.llm.tasks import Batches, cogroup_cells
from playhead.operators.graphs import connected_components
from playhead.operators.keyed import broadcast_if_small, join_on
from playhead.runtime import materialize_and_reset_stats

# Upper bounds on the average number of tokens and sets per block, and of probe rows per salted replica.
BLOCK_TOKENS = 100_000
BLOCK_SETS = 64
BLOCK_VISITORS = 128

# Maximum number of cells in a task's membership matrix of probe sets by block shingles.
_TABLE_CELLS = 2**24


def jaccard_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked when ``100 * intersection >= percent * union`` for their sets of ``width``-word
    shingles. ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the
    directly linked documents. Null or blank text has no shingles and no links. Rows with a null id
    are excluded, and only one row is used per duplicate id. Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    profiles = materialize_and_reset_stats(profile_shingle_sets(docs, width, percent))
    distinct_sets = materialize_and_reset_stats(
        profiles.filter("NOT apart AND n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
    )
    ordered_sets = materialize_and_reset_stats(
        _build_ordered_sets(docs, distinct_sets, width, percent)
    )
    families = materialize_and_reset_stats(_group_into_families(ordered_sets, percent))
    matches = materialize_and_reset_stats(
        _join_families(families, percent, block_tokens)
    )

    set_groups = join_on(
        ordered_sets.select("set_id", "family"),
        _family_groups(families, matches),
        ["family"],
    )
    intra_family_links = (
        when(col("close_knit"), col("documents")).otherwise(col("copies")) - 1
    )
    set_results = distinct_sets.join(set_groups, "set_id", "left").select(
        "digest",
        coalesce("component_id", "set_id").alias("component_id"),
        (intra_family_links + zeroifnull("outside_links")).alias("n_links"),
    )
    return join_on(profiles, set_results, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep only the smallest id in each :func:`jaccard_groups` component. Rows with a null id are kept."""
    duplicate_ids = (
        jaccard_groups(docs, width, percent)
        .filter("component_id < doc_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(materialize_and_reset_stats(duplicate_ids)),
        "doc_id",
        "left_anti",
    ).select(docs["*"])


def _build_ordered_sets(
    docs: DataFrame, distinct_sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the sets with enough shared shingles to match, as sorted ``tokens`` whose high bits encode frequency."""
    representatives = broadcast_if_small(
        distinct_sets.select(
            col("set_id").alias("doc_id"), col("digest").alias("expected")
        )
    )
    shingled = with_shingles(
        docs.select("doc_id", "text").join(representatives, "doc_id"), width
    ).filter("digest = expected")
    postings = materialize_and_reset_stats(
        shingled.select(
            col("doc_id").alias("set_id"), explode("shingles").alias("shingle")
        )
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    token = shiftleft(floor(3 * log2("count")), HASH_BITS) + col("shingle")
    token_lists = (
        join_on(postings, shared_shingles, ["shingle"])
        .groupBy("set_id")
        .agg(collect_list(token).alias("tokens"))
    )
    ordered_sets = distinct_sets.join(
        token_lists.withColumn("tokens", sort_array(array_distinct("tokens"))), "set_id"
    )
    family_key = struct(
        xxhash64("n_shingles", "tokens").alias("high"),
        xxhash64("tokens", "n_shingles").alias("low"),
    )
    return ordered_sets.filter(
        100 * _n_tokens() >= percent * col("n_shingles")
    ).withColumn("family", family_key)


def _group_into_families(ordered_sets: DataFrame, percent: int) -> DataFrame:
    """Aggregate sets with the same size and shared tokens into one row per family.

    All members have the same similarity to any set outside the family. ``close_knit`` is true
    when they also meet the similarity threshold with each other.
    """
    families = ordered_sets.groupBy("family", "n_shingles", "tokens").agg(
        F.min("set_id").alias("node"), F.sum("copies").alias("documents")
    )
    return families.withColumns(
        {
            "close_knit": (100 + percent) * _n_tokens()
            >= 2 * percent * col("n_shingles"),
            "min_hash": array_min(
                transform("tokens", lambda token: token % 2**HASH_BITS)
            ),
            "n_tokens": _n_tokens(),
        }
    )


def _join_families(families: DataFrame, percent: int, block_tokens: int) -> DataFrame:
    """Self-join families, returning the link count and task-local ``root`` per matched ``node`` and task."""
    blocks_needed = greatest(F.sum("n_tokens") / block_tokens, count("*") / BLOCK_SETS)
    block_counts = families.groupBy("min_hash").agg(ceil(blocks_needed).alias("pieces"))
    block_id = xxhash64("min_hash", pmod(xxhash64("node"), "pieces"))
    assignments = materialize_and_reset_stats(
        join_on(families, block_counts, ["min_hash"]).select(
            "node", block_id.alias("block")
        )
    )

    def select_prefixes(min_overlap: Column) -> DataFrame:
        """Return the ``prefix`` of each set that must hold its first common token with any set sharing ``min_overlap`` tokens."""
        prefix_length = greatest(_n_tokens() - ceil(min_overlap) + 1, lit(0)).cast(
            "int"
        )
        return families.select(
            "node", "n_shingles", F.slice("tokens", 1, prefix_length).alias("prefix")
        )

    # The larger set of a pair probes the smaller one, so the indexed side can use a shorter prefix.
    size = col("n_shingles")
    token = explode("prefix").alias("token")
    indexed_tokens = (
        select_prefixes(2 * percent * size / (100 + percent))
        .join(assignments, "node")
        .select("block", size, token)
    )
    prefix_index = indexed_tokens.groupBy("token", "block").agg(
        F.min(size).alias("smallest"), F.max(size).alias("largest")
    )
    candidates = join_on(
        select_prefixes(percent * size / 100).select("node", size, token),
        prefix_index,
        ["token"],
    )
    probes = candidates.filter(
        (col("smallest") <= size) & (100 * col("largest") >= percent * size)
    )

    roles = probes.select("node", "block", lit(False).alias("home")).union(
        assignments.withColumn("home", lit(True))
    )
    roles = roles.groupBy("node", "block").agg(
        F.max("home").alias("resident"), (~F.min("home")).alias("visitor")
    )
    block_rows = join_on(
        _salt_skewed_blocks(materialize_and_reset_stats(roles)),
        families.select("node", "n_shingles", "documents", "tokens"),
        ["node"],
    )
    search_fn = partial(_search_block, percent)
    return cogroup_cells(
        block_rows,
        ["block", "salt"],
        search_fn,
        "node long, root long, links long",
        combine=_reduce_to_roots,
    )


def _salt_skewed_blocks(roles: DataFrame) -> DataFrame:
    """Replicate a skewed block's build rows across ``salt`` values, and split its probe rows among them."""
    salt_counts = roles.groupBy("block").agg(
        ceil(count_if("visitor") / BLOCK_VISITORS).alias("salts")
    )
    probe_salt = pmod(xxhash64("node", "block"), "salts")
    salt = explode(
        when(col("resident"), sequence(lit(0), col("salts") - 1)).otherwise(
            array(probe_salt)
        )
    )
    salted = join_on(roles, salt_counts.filter("salts > 0"), ["block"]).withColumn(
        "salt", salt
    )
    return salted.withColumn(
        "visitor", col("visitor") & (col("salt") == probe_salt)
    ).drop("salts")


def _family_groups(families: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign a ``component_id`` to each family whose members are connected, directly or via another family."""
    components = materialize_and_reset_stats(
        connected_components(matches.select("node", "root"))
    )
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    linked_nodes = join_on(components, min_nodes, ["component"]).join(
        matches.groupBy("node").agg(F.sum("links").alias("outside_links")), "node"
    )
    connected_families = families.join(linked_nodes, "node", "left").filter(
        "close_knit OR smallest IS NOT NULL"
    )
    component_id = coalesce("smallest", "node").alias("component_id")
    return connected_families.select(
        "family", "close_knit", "documents", "outside_links", component_id
    )


def _n_tokens() -> Column:
    return F.size("tokens").cast("long")


def _to_ordered_sets(batch: pa.RecordBatch) -> OrderedSets:
    return OrderedSets(*flatten_lists(batch["tokens"]), batch["n_shingles"].to_numpy())


def _search_block(
    percent: int, residents: pa.RecordBatch, visitors: Batches
) -> Batches:
    trie = SetTrie(_to_ordered_sets(residents))
    cells_per_probe = len(trie.vocabulary) + 16 * residents.num_rows
    for batch in visitors:
        for chunk in slice_by_size(
            np.full(batch.num_rows, cells_per_probe), _TABLE_CELLS
        ):
            is_match = np.zeros(
                (residents.num_rows, len(probe_rows := batch[chunk])), bool
            )
            for build_row, matched_probes in trie.matches(
                _to_ordered_sets(probe_rows), percent
            ):
                is_match[build_row, matched_probes] = True
            nodes, sizes, doc_counts = (
                np.concatenate(
                    [residents[name].to_numpy(), probe_rows[name].to_numpy()]
                )
                for name in ("node", "n_shingles", "documents")
            )
            build_idx, probe_idx = np.nonzero(is_match)
            probe_idx = probe_idx + residents.num_rows
            # Count each pair only once: in the block of the smaller set, breaking ties by smaller id.
            size_diff = sizes[probe_idx] - sizes[build_idx]
            keep = np.where(
                size_diff == 0, nodes[build_idx] < nodes[probe_idx], size_diff > 0
            )
            src = np.append(build_idx[keep], probe_idx[keep])
            dst = np.append(probe_idx[keep], build_idx[keep])
            yield _reduce_to_roots(
                pa.record_batch(
                    {"node": nodes[src], "root": nodes[dst], "links": doc_counts[dst]}
                )
            )


def _reduce_to_roots(ties: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce ``node``-to-``root`` edges to one row per node, using union-find with path compression."""
    nodes, src = np.unique(ties["node"].to_numpy(), return_inverse=True)
    dst = np.searchsorted(nodes, ties["root"].to_numpy())
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    link_counts = np.bincount(src, ties["links"].to_numpy()).astype(np.int64)
    return pa.record_batch({"node": nodes, "root": nodes[roots], "links": link_counts})
