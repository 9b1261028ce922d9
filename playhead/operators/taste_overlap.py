"""Exact Jaccard similarity join of users by their artist sets.

This is a prefix-filter set similarity join (Chaudhuri, Ganti and Kaushik, 2006) with pairs of
artists as signatures. Sort each user's artists by ascending popularity and hash them into ``g``
buckets. Two users who must share ``o`` artists have their first ``g + 1`` common ones before the
last ``o - g - 1`` of each list, and two of those fall into the same bucket. So only users who share
a same-bucket pair of their rarer artists are compared. There are no false negatives, and a universally
popular artist generates no candidates. ``g`` grows with the list size, which keeps buckets small.

The number of user pairs that share two popular artists still grows quadratically with the
audience. So each signature carries two upper bounds on the overlap, and the join prunes the pairs
that fail either before they are shuffled. One is positional, based on the artists left in the list.
The other comes from a bitmap in which each artist flips one bit (Sandes, Teodoro and Melo, 2020):
the Hamming distance between two bitmaps is at most the size of the sets' symmetric difference.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from playhead.operators.keyed import broadcast_if_small, join_on, salted_join
from playhead.operators.listening import filter_listens
from playhead.operators.timeline import with_row_number
from playhead.runtime import materialize

BITMAP_WORDS = 4


def find_similar_listeners(
    plays: DataFrame, min_jaccard: float = 0.4, min_artists: int = 5
) -> DataFrame:
    """Return all pairs of users with at least ``min_artists`` artists each and at least ``min_jaccard`` similarity."""
    threshold = Fraction(min_jaccard).limit_denominator()
    if (
        not 0 < threshold <= 1
        or math.ceil(_min_overlap_fraction(threshold) * min_artists) < 2
    ):
        raise ValueError(
            "min_jaccard and min_artists must demand at least two shared artists"
        )
    user_artists = materialize(_rank_user_artists(plays, min_artists))
    candidate_pairs = materialize(_generate_candidate_pairs(user_artists, threshold))
    artist_lists = broadcast_if_small(
        materialize(_collect_artist_lists(user_artists, candidate_pairs))
    )

    intersection_size = col("shared_artists")
    union_size = col("size") + col("other_size") - intersection_size
    return (
        candidate_pairs.join(artist_lists, "user_name")
        .join(artist_lists.toDF("other", "other_artists"), "other")
        .withColumn(
            "shared_artists",
            F.size(array_intersect("artists", "other_artists")).cast("bigint"),
        )
        .filter(intersection_size >= _ceil_fraction(union_size, threshold))
        .select(
            least("user_name", "other").alias("user_a"),
            greatest("user_name", "other").alias("user_b"),
            intersection_size,
            (intersection_size / union_size).alias("jaccard"),
        )
    )


def _rank_user_artists(plays: DataFrame, min_artists: int) -> DataFrame:
    """Rank each user's artists rarest first (``place``), add set ``size`` and ``bitmap``, and drop single-listener artists."""
    user_artists = filter_listens(plays).select("user_name", "artist").distinct()
    popularity = user_artists.groupBy("artist").agg(F.count("*").alias("listeners"))
    user_stats = (
        user_artists.groupBy("user_name")
        .agg(F.count("*").alias("size"), _artist_bitmap_agg())
        .filter(col("size") >= min_artists)
    )
    enriched = materialize(
        join_on(
            join_on(user_artists, popularity, ["artist"]), user_stats, ["user_name"]
        )
    )
    ranked = with_row_number(enriched, ["user_name"], ["listeners", "artist"])
    return ranked.filter(col("listeners") > 1).drop("listeners")


def _artist_bitmap_agg() -> Column:
    """Aggregate artists into a bitmap of 64-bit words, in which each artist flips one bit."""
    word_index = pmod(shiftright(xxhash64("artist"), 6), lit(BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(xxhash64(artist) & 63))")
    return array(
        *[
            bit_xor(when(word_index == i, bit_mask).otherwise(0))
            for i in range(BITMAP_WORDS)
        ]
    ).alias("bitmap")


def _collect_artist_lists(
    user_artists: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Collect the multi-listener ``artists`` of each user who appears in a candidate pair."""
    candidate_users = candidate_pairs.select(
        explode(array("user_name", "other")).alias("user_name")
    ).distinct()
    candidate_artists = join_on(
        user_artists, candidate_users, ["user_name"], "left_semi"
    )
    return candidate_artists.groupBy("user_name").agg(
        collect_list("artist").alias("artists")
    )


def _generate_candidate_pairs(
    user_artists: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that may meet the threshold. ``user_name`` has the smaller set and determines the bucket count."""
    size = col("size")
    min_overlap_as_smaller = _ceil_fraction(size, _min_overlap_fraction(threshold))
    min_partner_size = _ceil_fraction(size, threshold)
    own_tier = _tier(size, threshold)
    smaller_side = _generate_signatures(user_artists, own_tier, min_overlap_as_smaller)
    partner_tiers = explode(sequence(_tier(min_partner_size, threshold), own_tier))
    larger_side = _generate_signatures(user_artists, partner_tiers, min_partner_size)
    larger_side = larger_side.toDF(
        "other", "other_size", "other_bitmap", "other_room", "signature"
    )

    is_canonical_order = (size < col("other_size")) | (
        (size == col("other_size")) & (col("user_name") < col("other"))
    )
    total_size = size + col("other_size")
    min_overlap = _ceil_fraction(total_size, threshold / (1 + threshold))
    hamming_distance = sum(
        bit_count(col("bitmap")[i].bitwiseXOR(col("other_bitmap")[i]))
        for i in range(BITMAP_WORDS)
    )
    return (
        salted_join(smaller_side, larger_side, ["signature"])
        .filter(
            is_canonical_order & (size >= _ceil_fraction(col("other_size"), threshold))
        )
        .filter(
            (least("room", "other_room") >= min_overlap)
            & (total_size - hamming_distance >= 2 * min_overlap)
        )
        .select("user_name", "size", "other", "other_size")
        .distinct()
    )


def _generate_signatures(
    user_artists: DataFrame, tier: Column, min_overlap: Column
) -> DataFrame:
    """Hash same-bucket artist pairs. ``room`` is the maximum overlap if the pair is among the first shared artists."""
    num_buckets = expr("shiftleft(1, tier)")
    max_overlap = col("size") - col("second.place") + num_buckets + 1
    signature = xxhash64("tier", "first.artist", "second.artist")
    return (
        user_artists.withColumn("tier", tier)
        .filter(col("place") <= col("size") - min_overlap + num_buckets + 1)
        .groupBy(
            "user_name", "size", "bitmap", "tier", pmod(F.hash("artist"), num_buckets)
        )
        .agg(
            collect_list(struct("place", xxhash64("artist").alias("artist"))).alias(
                "members"
            )
        )
        .withColumn("first", explode("members"))
        .withColumn("second", explode("members"))
        .filter("first.place < second.place")
        .select(
            "user_name",
            "size",
            "bitmap",
            max_overlap.alias("room"),
            signature.alias("signature"),
        )
    )


def _min_overlap_fraction(threshold: Fraction) -> Fraction:
    """Return the minimum fraction of the smaller set that two similar users must share."""
    return 2 * threshold / (1 + threshold)


def _tier(size: Column, threshold: Fraction) -> Column:
    """Return the base-2 logarithm of the bucket count, about one bucket per three required artists."""
    min_overlap = _ceil_fraction(size, _min_overlap_fraction(threshold))
    return log2(greatest(min_overlap / 3, lit(1.0))).cast("int")


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    return ceil(count * fraction.numerator / fraction.denominator)
