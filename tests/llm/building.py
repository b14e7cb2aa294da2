"""Helpers that build small test corpora. All text is synthetic."""

import random
import zlib
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelrank.llm.corpus import SCHEMAS
from panelrank.session import create_local_dataframe

# Temporary column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "doc",
    "found",
    "lines",
    "position",
    "rank",
    "row",
    "node",
    "digest",
    "shortened",
)

_SYLLABLES = (
    "th",
    "er",
    "on",
    "an",
    "re",
    "he",
    "in",
    "ed",
    "nd",
    "ha",
    "é",
    "ü",
    "tion",
    "ble",
)


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with very few repeated bigrams."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words separated by spaces."""
    return " ".join(words(rng, count))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ids and texts, with each of ``CONFLICTING_COLUMNS`` set to a constant."""
    docs = create_local_dataframe(spark, rows, "doc_id bigint, text string")
    return docs.withColumns({name: lit("given") for name in CONFLICTING_COLUMNS})


def assert_input_columns_preserved(rows: list) -> None:
    """Assert that ``CONFLICTING_COLUMNS`` still hold the value set by :func:`documents`."""
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"given"}


def to_multiset(rows: Iterable, *columns: str) -> Counter:
    """Return the given columns of collected rows as a multiset."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def distinct_sorted_by_id(rows: Iterable[tuple[int | None, str | None]]) -> list[tuple]:
    """Deduplicate rows and sort them by id, nulls last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
