"""Helpers that build small inputs for tests with hand-computed results."""

import datetime
import shutil
from collections.abc import Iterable, Sequence
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrank.session import create_local_dataframe
from panelrank.sources.market import KEY_SCHEMA, SCHEMAS

NAN = float("nan")
INF = float("inf")


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after Monday, 2022-01-03."""
    return datetime.date(2022, 1, 3) + datetime.timedelta(offset)


def history(spark: SparkSession, code: int = 1, **columns: Sequence) -> DataFrame:
    """Build one security's bars on consecutive days, with the given columns as doubles."""
    rows = [
        (day(n), code, *values)
        for n, values in enumerate(zip(*columns.values(), strict=True))
    ]
    return create_local_dataframe(spark, rows, _add_double_columns(KEY_SCHEMA, columns))


def make_cross_section(
    spark: SparkSession,
    codes: Sequence[int] | None = None,
    on: int = 0,
    **columns: Sequence,
) -> DataFrame:
    """Build one day's rows in source order, with the given double columns. Default codes start at 1."""
    values = list(zip(*columns.values(), strict=True))
    codes = codes or range(1, len(values) + 1)
    rows = [
        (day(on), code, seq, *row) for seq, (code, row) in enumerate(zip(codes, values))
    ]
    return create_local_dataframe(
        spark, rows, _add_double_columns(f"{KEY_SCHEMA}, row_seq bigint", columns)
    )


def make_numbered_bars(spark: SparkSession, num_rows: int, *exprs: str) -> DataFrame:
    """Build ``num_rows`` bars, 50 days per security, with SQL expressions over each bar's ``id``."""
    key_exprs = (
        f"date_add(DATE '{day(0)}', int(id % 50)) AS trade_date",
        "id DIV 50 AS securities_code",
    )
    return spark.range(num_rows).selectExpr(*key_exprs, *exprs)


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by date and code by default."""
    order_by = order_by or ("trade_date", "securities_code")
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda r: [r[key] for key in order_by])
    ]


def list_checkpoints(spark: SparkSession) -> set[Path]:
    """Return the session's checkpoint folders that contain part files."""
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    return {part.parent for part in folder.glob("rdd-*/part-*")}


def write_input(folder: str, table: str, rows: Iterable[dict]) -> None:
    """Write an input table. Columns missing from a row are NULL."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), f"{folder}/{table}.parquet"
    )


def read_input(folder: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def copy_inputs(source: str, target: str, *tables: str) -> None:
    """Copy the given input tables to another market data folder."""
    for table in tables:
        shutil.copyfile(f"{source}/{table}.parquet", f"{target}/{table}.parquet")


def _add_double_columns(schema: str, names: Iterable[str]) -> str:
    return ", ".join([schema, *[f"{name} double" for name in names]])
