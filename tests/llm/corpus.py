"""Small test corpora. All text is synthetic, including the insults and corrupt bytes."""

import os
import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "ka lo mi ne su ta ri vo hä jy".split(),
    "south": "que zar ill ción ber dos pue ña gua el".split(),
    "east": "жи ра ст ов ен ка пр ли до ны".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "12 345 !?",
    "nul\0byte and\x1cseparators\x85here\xa0too",
    "居間で 🎧👩‍👩‍👧 é ǅ İß",
    "  two  blanks   and a tail  ",
    "it's they'll 'quoted'\n\n\nnext",
    "x" * 5000,
    "la " * 3000,
]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    ).strip()


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("clutter") for name in (*names, "count", "label", "draw", "a.b")}
    )


def connect_duckdb(data_dir: str, table_name: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table_name} AS SELECT * FROM '{os.path.join(data_dir, table_name)}.parquet'"
    )
    return connection
