"""General-purpose helpers for columns and column names."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return true where none of the columns is null."""
    return all_of(isnotnull(col) for col in cols)


def is_true(condition: Column) -> Column:
    """Treat a null ``condition`` as false, so that negating the result keeps rows where it is null."""
    return condition.eqNullSafe(True)


def digest(*cols: ColumnOrName) -> Column:
    """Hash the columns with SHA-256 truncated to 128 bits, for null-safe equality comparisons."""
    strings = [to_column(col).cast("string") for col in cols]
    length_prefixed = [
        part
        for text in strings
        for part in (coalesce(octet_length(text), lit(-1)).cast("string"), text)
    ]
    return unhex(substring(sha2(concat_ws(":", *length_prefixed), 256), 1, 32))
