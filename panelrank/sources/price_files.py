"""Parse price CSV files with varying schemas line by line, flagging malformed lines.

Work is partitioned by line rather than by file, so a bulk export is spread across many tasks. Each
header is parsed once, and its data lines carry only the positions of the known columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    split,
    substring_index,
)

from panelrank.columns import DATE
from panelrank.functions.parsing import csv_fields
from panelrank.sources.layouts import PRICE_LAYOUT, CsvColumn, field_text

_KNOWN_HEADERS = f"array{tuple(column.header for column in PRICE_LAYOUT)}"
_LINES_PER_CHUNK = 1024


def with_header(files: DataFrame, text_column: str) -> DataFrame:
    """Add ``header``, parsed from the first line of ``text_column`` (empty if missing or malformed)."""
    first_line = regexp_replace(
        substring_index(text_column, "\n", 1), r"\A\uFEFF|\r\z", ""
    )
    lines = files.withColumn("header", nullif(first_line, lit("")))
    return lines.withColumn("header", coalesce(csv_fields("header"), array()))


def header_binding(known_columns: Sequence[CsvColumn] = PRICE_LAYOUT) -> Column:
    """Build a struct with the field count of ``header`` and the index of each known column."""
    positions = ", ".join(
        f"int(array_position(header, '{column.header}')) - 1"
        for column in known_columns
    )
    return expr(
        f"struct(size(header) AS n_fields, array({positions}) AS places) AS binding"
    )


def split_into_lines(files: DataFrame) -> DataFrame:
    """Explode whole files (``file_id``, ``csv_text``) into one row per non-empty data line."""
    lines = posexplode(split("csv_text", r"\r?\n")).alias("index", "line")
    return (
        with_header(files, "csv_text")
        .select("file_id", header_binding(), "csv_text")
        .select("file_id", "binding", lines)
        .filter("index > 0 AND line != ''")
        .selectExpr("file_id", "index + 1L AS line_no", "binding", "line")
        .repartition("file_id", expr(f"line_no DIV {_LINES_PER_CHUNK}"))
    )


def parse_lines(
    lines: DataFrame,
    layout: Sequence[CsvColumn] = PRICE_LAYOUT,
    bare_quotes: bool = False,
) -> DataFrame:
    """Parse lines into the typed columns of ``layout``, adding a ``reason`` for rejected lines."""
    known_fields = (
        f"transform(binding.places, place -> {field_text('get(_fields, place)')})"
    )
    raw_columns = {
        column.raw: expr(f"_known[{PRICE_LAYOUT.index(column)}]") for column in layout
    }
    invalid_value_cases = " ".join(
        f"WHEN {c.is_invalid} THEN 'invalid {c.header}'" for c in layout
    )
    reason = f"""CASE
        WHEN _fields IS NULL THEN 'broken quoting'
        WHEN size(_fields) != binding.n_fields THEN 'wrong number of fields'
        {invalid_value_cases}
    END"""
    return (
        lines.withColumn("_fields", csv_fields("line", bare_quotes))
        .withColumn("_known", expr(known_fields))
        .withColumns(raw_columns)
        .withColumns({column.name: column.parse(column.raw) for column in layout})
        .withColumn("reason", expr(reason))
        .drop("binding", "_fields", "_known", *raw_columns)
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns, accepted and rejected counts, and date range."""
    headers = with_header(files, "csv_text").selectExpr(
        "file_id",
        "file_name",
        f"array_join(array_except({_KNOWN_HEADERS}, header), ',') AS missing_columns",
        f"size(filter(header, name -> NOT array_contains({_KNOWN_HEADERS}, name)))"
        " AS n_extra_columns",
    )
    counts = (
        parse_lines(split_into_lines(files))
        .selectExpr("file_id", f"IF(reason IS NULL, {DATE}, NULL) AS accepted_date")
        .groupBy("file_id")
        .agg(
            expr("count(accepted_date) AS n_accepted"),
            expr("count(*) - count(accepted_date) AS n_rejected"),
            expr("min(accepted_date) AS first_date"),
            expr("max(accepted_date) AS last_date"),
        )
    )
    return headers.join(counts, "file_id", "left").fillna(
        0, ["n_accepted", "n_rejected"]
    )
