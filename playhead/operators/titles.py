"""Entity resolution that maps spelling and edition variants of a song or series to a canonical name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    rint,
    sequence,
    struct,
    substr,
    substring,
    to_json,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from playhead.functions.columns import any_of, all_not_null
from playhead.functions.text import folded
from playhead.operators.graphs import connected_components
from playhead.operators.keyed import join_on
from playhead.runtime import materialize

# Keywords that mark a bracketed or dash-separated suffix as an edition note rather than part of the title.
EDITION_KEYWORDS = (
    "acoustic",
    "bonus",
    "deluxe",
    "demo",
    "edit",
    "edition",
    "explicit",
    "extended",
    "feat",
    "featuring",
    "ft",
    "instrumental",
    "live",
    "mix",
    "mono",
    "remaster",
    "remastered",
    "remix",
    "stereo",
    "uncut",
    "version",
)
_NOTE_BODY_PATTERN = rf"(?=[^()\[\]]*\b(?:{'|'.join(EDITION_KEYWORDS)})\b)[^()\[\]]*+"
_EDITION_NOTE_PATTERN = rf"(?i)(?<=\S)(?:\s*[(\[]{_NOTE_BODY_PATTERN}[)\]]|\s+-\s(?!.*\s-\s){_NOTE_BODY_PATTERN}$)"
# Matches the trailing Roman numeral of a sequel title such as "Tide II".
_ROMAN_NUMERAL_PATTERN = r"(?i)\s([ivx]+)\s*$"


def resolve_title_variants(plays: DataFrame) -> DataFrame:
    """Return one row per spelling of a song or series, with its canonical name.

    Spellings match if they differ only in case, accents, spacing, punctuation or an edition note
    such as ``(Live)``. A single insertion, deletion, substitution or adjacent transposition also
    matches, regardless of name length, but only if the artist or episode, the duration and any
    numbers in the title agree. Names with no character in common, such as ``A`` and ``B``, do not match.
    The canonical name is the most played spelling without an edition note.
    """
    spelling_counts = materialize(_count_spellings(plays))
    typo_corrections = connected_components(_build_typo_edges(spelling_counts)).toDF(
        "work", "corrected"
    )
    spellings = (
        join_on(spelling_counts, typo_corrections, ["work"], "left")
        .groupBy(
            coalesce("corrected", "work").alias("work"),
            "kind",
            "artist",
            "title",
            "is_edition",
        )
        .agg(F.sum("num_samples").alias("num_samples"))
    )
    is_untrimmed = col("title") != trim("title")
    sort_key = struct(
        "is_edition", -col("num_samples"), is_untrimmed, "artist", "title"
    )
    works = spellings.groupBy("work").agg(
        F.min(sort_key).alias("canonical"),
        count("*").alias("num_variants"),
        F.sum("num_samples").alias("total_samples"),
    )
    return join_on(spellings, works, ["work"]).select(
        "kind",
        "artist",
        "title",
        col("canonical.artist").alias("canonical_artist"),
        col("canonical.title").alias("canonical_title"),
        "is_edition",
        "num_samples",
        "num_variants",
        "total_samples",
    )


def with_canonical_songs(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each song's ``artist`` and ``title`` with their canonical values."""
    column_map = {name: f"canonical_{name}" for name in ("artist", "title")}
    is_renamed = any_of(
        col(name) != col(canonical) for name, canonical in column_map.items()
    )
    replacements = variants.filter((col("kind") == "song") & is_renamed).select(
        *column_map, *column_map.values()
    )
    return (
        join_on(df, replacements, list(column_map), "left")
        .withColumns(
            {name: coalesce(canonical, name) for name, canonical in column_map.items()}
        )
        .select(*df.columns)
    )


def _count_spellings(plays: DataFrame) -> DataFrame:
    """Count samples per spelling, episode and duration, and add the normalized ``work`` key."""
    is_series = all_not_null("series_name")
    is_song = all_not_null("artist", "title") & ~col("media_type").eqNullSafe("Video")
    counts = (
        plays.filter(is_series | is_song)
        .groupBy(
            when(is_series, "series").otherwise("song").alias("kind"),
            when(~is_series, col("artist")).alias("artist"),
            coalesce("series_name", "title").alias("title"),
            "season",
            "episode",
            rint("duration").alias("duration"),
        )
        .agg(count("*").alias("num_samples"))
    )
    base_title = regexp_replace("title", _EDITION_NOTE_PATTERN, "")
    work_key = struct(
        "kind", folded("artist").alias("by"), folded(base_title).alias("name")
    )
    numbers = concat(
        regexp_replace(base_title, r"\D+", ""),
        upper(regexp_extract(base_title, _ROMAN_NUMERAL_PATTERN, 1)),
    )
    return counts.withColumns(
        {"work": work_key, "numbers": numbers, "is_edition": base_title != col("title")}
    )


def _build_typo_edges(spelling_counts: DataFrame) -> DataFrame:
    """Build edges that connect names of the same recording that are one edit apart, independently of other names."""
    name = col("work.name")
    blocking_key = xxhash64(
        to_json(struct("kind", "work.by", "season", "episode", "duration", "numbers"))
    )
    candidates = spelling_counts.filter(col("duration") > 0)
    names = candidates.select("work", blocking_key.alias("recording")).distinct()
    edit_hashes = names.withColumn("slip", explode(_single_edit_hashes(name)))
    buckets = edit_hashes.groupBy("recording", "slip").agg(
        F.min("work").alias("hub"), count("*").alias("names")
    )
    return join_on(
        edit_hashes, buckets.filter("names > 1"), ["recording", "slip"]
    ).select("work", "hub")


def _single_edit_hashes(name: Column) -> Column:
    """Hash the name with a wildcard inserted, a character masked, or an adjacent pair sorted, at each position.

    Two names share a hash if and only if they are at most one edit apart and have a character in common.
    """

    def hashes_at(position: Column) -> Column:
        def hash_edit(replacement: Column, num_replaced: int) -> Column:
            return xxhash64(
                left(name, position),
                replacement,
                substr(name, position + 1 + num_replaced),
            )

        pair = substring(name, position + 1, 2)
        return array(
            hash_edit(lit(""), 0),
            hash_edit(lit(""), 1),
            hash_edit(least(pair, reverse(pair)), 2),
        )

    hashes = array_distinct(
        flatten(transform(sequence(lit(0), length(name)), hashes_at))
    )
    empty_hash = xxhash64(lit(""), lit(""), lit(""))
    return array_remove(hashes, empty_hash)
