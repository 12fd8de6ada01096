"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = """doc Facts salt dropped lines cut clean place plan origin row scored host template result key position
    size set group tokens""".split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of id and text, optionally followed by language and source."""
    return make_dataframe(spark, rows, DOCUMENT_SCHEMA)


def generate_text(seed: int | str, n_words: int) -> str:
    """Generate random words, so that texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, "with.dot"]}
    )


def assert_clashing_columns_kept(result_df: DataFrame) -> None:
    distinct_rows = (
        result_df.select(*INTERNAL_COLUMN_NAMES, "`with.dot`").distinct().collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def run_duckdb_query(sql: str, folder: str, table: str = "documents") -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return conn.sql(sql).to_arrow_table()
