"""Strict CSV file readers. Columns are resolved by header name, never by position.

A path may be a file, a folder or a glob. Where order matters, ``row_seq`` is the 0-based line index
across all files, sorted by name. An invalid value fails the job that reads it.

For prices, security lists and templates, column order may vary by file, quoted fields may span
lines, and a quote inside an unquoted field is a literal. Even a single file is read in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    octet_length,
    raise_error,
    when,
)

from panelrank.columns import KEY, RANK, SEQ
from panelrank.functions.parsing import csv_fields
from panelrank.operators.groups import (
    broadcast_or_materialize,
    lookup,
    materialize_if_large,
    number_rows,
    number_sliced_rows,
    with_sliced_prefix_sums,
)
from panelrank.operators.validation import InvalidRankingError
from panelrank.sources.csv_records import read_lines, read_records, with_split
from panelrank.sources.layouts import (
    PRICE_LAYOUT,
    RANKING_LAYOUT,
    STOCK_LIST_LAYOUT,
    TEMPLATE_LAYOUT,
    UNLABELLED_PRICE_LAYOUT,
    CsvColumn,
    field_text,
)
from panelrank.sources.price_files import header_binding, parse_lines
from panelrank.storage import materialize


def read_price_csv(
    spark: SparkSession, path: str, with_label: bool = True, traced: bool = False
) -> DataFrame:
    """Read price files whose layouts may differ. Known columns missing from a file are NULL.

    ``traced`` adds lineage columns: the record's ``file_path``, its ``record_no`` within that file
    (excluding the header), and the ``line_no`` on which it starts. Both numbers are 1-based.
    """
    layout = PRICE_LAYOUT if with_label else UNLABELLED_PRICE_LAYOUT
    records_df = read_records(spark, path, numbered=traced)
    with_headers_df = _join_headers(
        records_df, materialize_if_large(_parse_headers(records_df, PRICE_LAYOUT))
    )
    # Share one error message: one per column would push generated code past the JVM's compile limit.
    error_message = when(isnotnull("reason"), _error_with_location("reason"))
    parsed_df = parse_lines(with_headers_df, layout, bare_quotes=True).withColumn(
        "_problem", error_message
    )
    validated_cols = [
        _raise_if_invalid(c.name, "_problem IS NOT NULL", col("_problem"))
        for c in layout
    ]
    lineage_cols = (
        [col("_file").alias("file_path"), "record_no", "line_no"] if traced else []
    )
    return parsed_df.select(SEQ, *lineage_cols, *validated_cols)


def read_stock_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the security list. All seven columns are required; extra columns are ignored."""
    return _cast_fields(_read_fields(spark, path, STOCK_LIST_LAYOUT), STOCK_LIST_LAYOUT)


def read_template_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the dates and codes to rank, numbered consecutively. Extra columns are ignored."""
    fields_df = _read_fields(spark, path, TEMPLATE_LAYOUT).withColumnRenamed(
        SEQ, "_line"
    )
    numbered_df = number_rows(fields_df, [], [asc("_line")], SEQ)
    return _cast_fields(
        numbered_df.withColumn(SEQ, expr(f"bigint({SEQ})")), TEMPLATE_LAYOUT, keep=[SEQ]
    )


def read_ranking_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking, whose header must be exactly date, code and rank."""
    fields_df = _read_ranking_fields(spark, path)
    ranking_df = _cast_fields(_with_row_seq(fields_df), RANKING_LAYOUT, keep=[SEQ])
    return ranking_df.selectExpr(SEQ, *KEY, f"int({RANK}) AS {RANK}")


def index_ranking_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one ranking file, adding each row's 1-based ``line_no`` and its ``byte_offset``.

    The offsets let a reader seek to a date or resume an interrupted transfer.
    """
    headers = _read_ranking_fields(spark, path).columns
    lines_df = read_lines(spark, path).drop("_file")
    increments = {"line_no": lit(1), "byte_offset": octet_length("line") + 1}
    indexed_df = with_sliced_prefix_sums(lines_df, [], ["_split"], increments).filter(
        "line_no > 0"
    )
    field_cols = {
        header: get("_fields", position) for position, header in enumerate(headers)
    }
    indexed_df = indexed_df.withColumn("_fields", csv_fields("line")).withColumns(
        field_cols
    )
    return _cast_fields(indexed_df, RANKING_LAYOUT, keep=list(increments)).withColumn(
        RANK, expr(f"int({RANK})")
    )


def _read_ranking_fields(spark: SparkSession, path: str) -> DataFrame:
    # Without enforceSchema=False, a file with a different header would be read by position.
    fields_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    expected = [column.header for column in RANKING_LAYOUT]
    if fields_df.columns != expected:
        raise InvalidRankingError(
            f"a ranking has the header {expected}, not {fields_df.columns}"
        )
    return fields_df


def _parse_headers(records_df: DataFrame, layout: Sequence[CsvColumn]) -> DataFrame:
    """Return each file's header line index and the ``binding`` of layout columns to its fields."""
    header_keys_df = records_df.groupBy("_file").agg(F.min(SEQ).alias(SEQ))
    return (
        records_df.join(
            broadcast_or_materialize(header_keys_df), ["_file", SEQ], "left_semi"
        )
        .withColumn("header", coalesce(csv_fields("line", bare_quotes=True), array()))
        .select("_file", col(SEQ).alias("_header_seq"), header_binding(layout))
    )


def _join_headers(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    return lookup(records_df, headers_df, ["_file"], SEQ).filter(f"{SEQ} > _header_seq")


def _read_fields(
    spark: SparkSession, path: str, layout: Sequence[CsvColumn]
) -> DataFrame:
    """Read ``row_seq`` and the required columns as raw strings, named after their headers.

    Trailing fields may be omitted. Extra fields raise an error, as they would misalign the values.
    """
    records_df = read_records(spark, path)
    headers_df = materialize(_parse_headers(records_df, layout))
    positions = {
        column.header: col("binding.places")[i] for i, column in enumerate(layout)
    }
    min_positions = headers_df.agg(*map(F.min, positions.values())).first()
    missing_headers = [
        name
        for name, position in zip(positions, min_positions)
        if position in (None, -1)
    ]
    if missing_headers:
        raise ValueError(f"a CSV header in {path} lacks {', '.join(missing_headers)}")

    is_malformed = "_fields IS NULL OR size(_fields) > binding.n_fields"
    error_message = _error_with_location(
        "IF(_fields IS NULL, 'broken quoting', 'too many fields')"
    )
    return (
        _join_headers(records_df, headers_df)
        .withColumn("_fields", csv_fields("line", bare_quotes=True))
        .withColumn(
            "_fields", _raise_if_invalid("_fields", is_malformed, error_message)
        )
        .select(
            SEQ,
            *[
                get("_fields", position).alias(name)
                for name, position in positions.items()
            ],
        )
    )


def _error_with_location(reason: str) -> Column:
    return expr(
        f"concat({reason}, ' in ', _file, ' on line ', line_no, ': ', left(line, 1000))"
    )


def _with_row_seq(scan_df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``row_seq`` to a file scan, relying on row order within each input split."""
    return number_sliced_rows(with_split(scan_df), [], ["_file", "_split"], SEQ).drop(
        "_split"
    )


def _cast_fields(
    fields_df: DataFrame, layout: Sequence[CsvColumn], keep: Sequence[str] = ()
) -> DataFrame:
    raw_exprs = [
        f"{field_text(f'`{column.header}`')} AS {column.raw}" for column in layout
    ]
    parsed_cols = {column.name: column.parse(column.raw) for column in layout}
    typed_df = fields_df.selectExpr(*keep, *raw_exprs).withColumns(parsed_cols)
    format_error = (
        "concat('invalid {0.header}: ', coalesce({0.raw}, 'no value'))".format
    )
    validated_cols = [
        _raise_if_invalid(c.name, c.is_invalid, expr(format_error(c))) for c in layout
    ]
    return typed_df.select(*keep, *validated_cols)


def _raise_if_invalid(name: str, is_invalid: str, error_message: Column) -> Column:
    """Return a column that raises when read on an invalid row, even if other columns are pruned.

    A filter would be pushed down below the parsing step and repeat it for every column it checks.
    """
    return (
        when(expr(is_invalid), raise_error(error_message))
        .otherwise(col(name))
        .alias(name)
    )
