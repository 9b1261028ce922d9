"""Column expressions for parsing and normalizing text."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
)

from playhead.functions.columns import ColumnOrName

# Accented Latin letters and their corresponding base letters.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def enum_name(text: ColumnOrName) -> Column:
    """``Playing`` for both ``DeviceState.Playing`` and ``Playing``."""
    return substring_index(text, ".", -1)


def or_placeholder(text: ColumnOrName, placeholder: str) -> Column:
    """Replace null or empty ``text`` with ``placeholder``."""
    return coalesce(nullif(text, lit("")), lit(placeholder))


def network_prefix(address: ColumnOrName) -> Column:
    """Strip the last segment of an IP address, leaving the prefix shared by devices in one household."""
    return nullif(regexp_extract(address, r"^(.*[^.:])[.:]", 1), lit(""))


def message_pattern(message: ColumnOrName) -> Column:
    """Return the first line of a message, trimmed, with numbers masked and ASCII letters lowercased."""
    masked = regexp_replace(substring_index(message, "\n", 1), "[0-9]+", "#")
    return trim(translate(masked, string.ascii_uppercase, string.ascii_lowercase))


def folded(text: ColumnOrName) -> Column:
    """Normalize text into a comparison key that ignores case, Latin accents, punctuation and whitespace.

    Falls back to the trimmed input if the key would be empty, as it would for ``...``.
    """
    normalized = replace(
        translate(lower(text), _ACCENTED, _UNACCENTED), lit("&"), lit("and")
    )
    stripped = regexp_replace(
        normalized, r"[\p{P}\p{Z}\s\p{InCombiningDiacriticalMarks}]+", ""
    )
    return coalesce(nullif(stripped, lit("")), trim(text))
