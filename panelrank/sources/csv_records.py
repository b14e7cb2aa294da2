"""Parallel record reader for CSV files with multiline quoted fields.

Spark's ``multiLine`` option reads each file in one task, because a task that starts mid-file cannot
tell whether it is inside quotes. This module instead reads input splits as plain lines and checks
each line under both starting states: whether it ``opens`` a quoted field if it starts outside one,
and whether it ``closes`` one if it starts inside. Propagating the quote state, first within splits
and then across them, identifies the splits that start inside a field. Their leading lines are
reassigned to the split where the record began. Record boundaries are never guessed, and a quote in
the middle of an unquoted field is treated as a literal.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from panelrank.columns import SEQ
from panelrank.functions.parsing import ends_in_quotes
from panelrank.operators.groups import broadcast_or_materialize, number_sliced_rows
from panelrank.storage import materialize

# Assume a longer record comes from an unbalanced quote, and fail before it exhausts task memory.
MAX_RECORD_LINES = 100_000

_SPLIT_KEY = ["_file", "_split"]
_STRIP_TRAILING_CR = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"


def with_split(scan_df: DataFrame) -> DataFrame:
    """Add each row's source ``_file`` and input ``_split``. Rows within a split are in file order."""
    return scan_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.file_block_start AS _split"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per ``line``, with its file and split. Only LF ends a line."""
    return with_split(spark.read.text(path, lineSep="\n")).withColumnRenamed(
        "value", "line"
    )


def read_records(
    spark: SparkSession,
    path: str,
    numbered: bool = False,
    max_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Read each non-empty record into ``line``, without its trailing LF or CRLF.

    ``line_no`` is the record's 1-based starting line in its ``_file``, and ``row_seq`` is that line's
    0-based index across all files, sorted by name. ``numbered`` adds a 0-based ``record_no`` per
    file. Lines are shuffled once, and only if they need to be concatenated or numbered.
    """
    has_quote = col("line").contains('"')
    lines_df = materialize(
        read_lines(spark, path)
        .withColumn("opens", has_quote & ends_in_quotes("line"))
        .withColumn("closes", has_quote & ~ends_in_quotes("""concat('"', line)"""))
        .withColumn("id", monotonically_increasing_id())
    )
    splits_df = broadcast_or_materialize(_summarize_splits(lines_df))
    records_df = lines_df.join(splits_df, _SPLIT_KEY).selectExpr(
        "file_start",
        "IF(id <= continued_through, earlier_home, split_start) AS home",
        f"split_start + id - first_id AS {SEQ}",
        "line",
        "opens",
        "closes",
    )
    if numbered:
        sorted_df = _drop_empty_records(
            _join_record_lines(records_df, max_lines)
        ).sortWithinPartitions(SEQ)
        records_df = number_sliced_rows(
            sorted_df, ["file_start"], ["home"], "record_no"
        )
    elif splits_df.filter("spans_lines").isEmpty():
        records_df = _drop_empty_records(records_df)
    else:
        records_df = materialize(
            _drop_empty_records(_join_record_lines(records_df, max_lines))
        )
    files_df = splits_df.filter("split_start = file_start").select(
        "file_start", "_file"
    )
    return (
        records_df.join(files_df, "file_start")
        .withColumn("line_no", expr(f"{SEQ} - file_start + 1"))
        .drop("file_start", "home", "opens", "closes")
    )


def _drop_empty_records(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("line", expr(_STRIP_TRAILING_CR)).filter("line != ''")


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Compute line offsets for each split and its file, and find the split's continuation lines.

    Lines with ids up to ``continued_through`` continue a record from an earlier split. That split
    starts at line ``earlier_home`` and is not necessarily the immediately preceding one.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    global_window = Window.orderBy("_file", "_split").rowsBetween(*preceding_rows)
    file_window = (
        Window.partitionBy("_file").orderBy("_split").rowsBetween(*preceding_rows)
    )
    last_resets_df = (
        lines_df.filter("opens != closes")
        .groupBy(*_SPLIT_KEY)
        .agg(F.max("id").alias("reset"))
    )
    splits_df = (
        lines_df.join(broadcast_or_materialize(last_resets_df), _SPLIT_KEY, "left")
        .groupBy(*_SPLIT_KEY)
        .agg(
            expr("count(*) AS n_lines"),
            expr("min(id) AS first_id"),
            expr("max(id) AS last_id"),
            expr("min(id) FILTER (WHERE closes) AS first_closing"),
            expr("bool_or(opens) AS spans_lines"),
            expr("bool_or(opens != closes) AS resets"),
            expr("count_if(opens AND id >= coalesce(reset, 0)) AS flips"),
        )
    )
    continuation_end = (
        "IF(starts_quoted, coalesce(first_closing, last_id), first_id - 1)"
    )
    owner_split_start = expr("IF(continued_through < last_id, split_start, NULL)")
    return (
        _with_starts_quoted(splits_df, file_window)
        .withColumn("split_start", _window_sum("n_lines", global_window))
        .withColumn(
            "file_start", col("split_start") - _window_sum("n_lines", file_window)
        )
        .withColumn("continued_through", expr(continuation_end))
        .withColumn("earlier_home", F.max(owner_split_start).over(file_window))
    )


def _with_starts_quoted(steps: DataFrame, before: WindowSpec) -> DataFrame:
    """Flag lines or splits that start inside quotes, using the preceding-rows window ``before``.

    A step with ``resets`` ends in the same quote state regardless of its initial state, so it can be
    treated as starting outside quotes. From there, each of the ``flips`` toggles the state.
    """
    flips_at_reset = coalesce(
        F.max(when(col("resets"), col("flipped"))).over(before), lit(0)
    )
    steps = steps.withColumn("flipped", _window_sum("flips", before))
    return steps.withColumn("starts_quoted", (col("flipped") - flips_at_reset) % 2 == 1)


def _window_sum(name: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(name).over(window), lit(0))


def _join_record_lines(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Concatenate the lines of each record. Records never span ``home`` partitions."""
    line_window = Window.partitionBy("home").orderBy(SEQ)
    preceding_window, running_window = (
        line_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    error_message = f"""concat('the record on line ', start - file_start + 1,
        ' has over {max_lines} lines; a quote may be missing')"""
    validated_line = (
        f"IF({SEQ} - start < {max_lines}, line, raise_error({error_message})) AS line"
    )
    return (
        lines_df.selectExpr("*", "opens != closes AS resets", "int(opens) AS flips")
        .transform(_with_starts_quoted, preceding_window)
        .withColumn("start", when(~col("starts_quoted"), col(SEQ)))
        .withColumn("start", F.max("start").over(running_window))
        .groupBy("home", "start", "file_start")
        .agg(
            expr(f"sort_array(collect_list(struct({SEQ}, {validated_line}))) AS lines")
        )
        .withColumn("line", array_join("lines.line", "\n"))
        .selectExpr("file_start", "home", f"start AS {SEQ}", "line")
    )
