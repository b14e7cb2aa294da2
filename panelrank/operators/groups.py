"""Exact, skew-tolerant operations on groups of any size.

A date's cross-section grows with the market, and one republished quote can make up a third of a
table, so no group is assumed to fit in one task. Each operation either reduces rows before the
shuffle or distributes a group across tasks. Plain windows and broadcasts are used only after a
size check.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    median,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from panelrank.sizes import (
    estimate_task_count,
    fits_broadcast_threshold,
    get_shuffle_partitions,
)
from panelrank.storage import materialize

Order = Sequence[Column | str]

# Session config key and default for the maximum rows of one group in a single task.
MAX_GROUP_ROWS_SETTING = "spark.panelrank.maxGroupRows"
MAX_GROUP_ROWS = 200_000
# Maximum number of tasks whose partial results a single task may merge.
FAN_IN = 512

# Maximum row count for broadcasting a narrow aggregate, such as one row per date.
_SUMMARY_ROWS = 100_000
# Expected number of sampled rows for a key exactly at the hot key threshold.
_HOT_SAMPLE_ROWS = 50
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame built from large tables, to compute it once and get its true size."""
    return df if fits_broadcast_threshold(df) else materialize(df)


def broadcast_or_materialize(summary: DataFrame) -> DataFrame:
    """Prepare a narrow aggregate for a join: broadcast it if small, otherwise materialize it."""
    arrow_table = summary.limit(_SUMMARY_ROWS + 1).toArrow()
    if len(arrow_table) > _SUMMARY_ROWS:
        return materialize(summary)
    return broadcast(summary.sparkSession.createDataFrame(arrow_table, summary.schema))


def deduplicate_by_key(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Keep the entire row with the lowest ``order_by`` per key. Tied rows must be identical.

    Partial aggregation removes duplicates before the shuffle. Aggregating each column, instead of
    one struct, keeps the aggregation hash-based and lets unused columns be pruned from the scan.
    """
    value_cols = [name for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(
        *[F.expr(f"min_by(`{c}`, {order_by}) AS `{c}`") for c in value_cols]
    )


def find_hot_keys(
    rows: DataFrame, key_col: str, min_rows: int, limit: int = 1000
) -> list | None:
    """Return keys with about ``min_rows`` rows or more, or ``None`` if over ``limit`` keys qualify.

    Counts are estimated from a sample of one column, so use them only to choose an execution plan.
    """
    sample = rows.select(key_col).sample(min(1.0, _HOT_SAMPLE_ROWS / min_rows), seed=0)
    hot_counts = (
        sample.groupBy(key_col)
        .count()
        .filter(col("count") >= min(_HOT_SAMPLE_ROWS, min_rows))
    )
    hot_keys = [
        row[key_col] for row in hot_counts.orderBy(key_col).limit(limit + 1).collect()
    ]
    return hot_keys if len(hot_keys) <= limit else None


def number_rows(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Order,
    position_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group and, optionally, the group size.

    ``order_by`` should be unique within a group. Unless every group is known to fit in one task,
    the rows are range-partitioned and sorted, which splits large groups into consecutive slices.
    """
    if _can_use_plain_window(rows, by):
        size_exprs = (
            {size_col: count("*").over(Window.partitionBy(*by))} if size_col else {}
        )
        return rows.withColumns(
            {position_col: _window_row_number(by, order_by)} | size_exprs
        )
    return _number_rows_by_range(rows, by, order_by, position_col, size_col)


def number_rows_by_orders(
    rows: DataFrame,
    by: Sequence[str],
    key: str,
    orderings: Mapping[str, Sequence[Column]],
) -> DataFrame:
    """Add a zero-based row number per entry in ``orderings``. ``key`` must be unique in a group.

    All orderings must be ascending and match in length and types. Large groups use a single range
    sort for all orderings, with each row replicated once per ordering.
    """
    if _can_use_plain_window(rows, by):
        return rows.withColumns(
            {
                name: _window_row_number(by, order_by)
                for name, order_by in orderings.items()
            }
        )
    sort_cols = [f"_order_{i}" for i in range(1 + len(next(iter(orderings.values()))))]
    sort_keys = [
        struct(
            *[expr.alias(name) for expr, name in zip([lit(i), *order_by], sort_cols)]
        )
        for i, order_by in enumerate(orderings.values())
    ]
    exploded = rows.select("*", inline(array(*sort_keys)))
    exploded = _number_rows_by_range(
        exploded, [sort_cols[0], *by], sort_cols[1:], "_position"
    )
    value_aggs = [
        first(name).alias(name) for name in rows.columns if name not in (*by, key)
    ]
    position_aggs = [
        F.expr(f"max(IF({sort_cols[0]} = {i}, _position, NULL)) AS {name}")
        for i, name in enumerate(orderings)
    ]
    return (
        exploded.groupBy(*by, key)
        .agg(*value_aggs, *position_aggs)
        .select(*rows.columns, *orderings)
    )


def number_sliced_rows(
    rows: DataFrame,
    by: Sequence[str],
    slice_key: Sequence[str],
    position_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Number rows without shuffling them. Each slice must already be sorted within one partition.

    A row's position is its index in its slice plus its group's row count in slices with a lower
    ``slice_key``. The rows are materialized first, since recomputing them could change the slices.
    """
    materialized = materialize(rows.withColumn("_id", monotonically_increasing_id()))
    join_key = struct(*slice_key, *by).alias("_run")
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("_rows").over(group_window.orderBy(*slice_key)) - col(
        "_rows"
    )
    offsets = (
        materialized.groupBy(*slice_key, *by)
        .agg(F.expr("min(_id) AS _first_id"), F.expr("count(*) AS _rows"))
        .select(
            join_key,
            (preceding_count - col("_first_id")).alias("_offset"),
            *([F.sum("_rows").over(group_window).alias(size_col)] if size_col else []),
        )
    )
    return (
        materialized.select("*", join_key)
        .join(broadcast_or_materialize(offsets), "_run")
        .withColumn(position_col, F.expr("_id + _offset"))
        .drop("_run", "_id", "_offset")
    )


def with_prefix_sum(
    rows: DataFrame, by: Sequence[str], order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col``: its sum over the group's preceding rows.

    The rows are range-partitioned and sorted, which splits large groups into consecutive slices.
    """
    sliced = rows.orderBy(*by, *order_by).withColumn("_slice", spark_partition_id())
    return with_sliced_prefix_sums(
        sliced, by, ["_slice"], {output_col: col(value_col)}
    ).drop("_slice")


def with_sliced_prefix_sums(
    rows: DataFrame,
    by: Sequence[str],
    slice_key: Sequence[str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum for each entry in ``value_exprs``.

    Rows must be sliced as in :func:`number_sliced_rows`. Row-level windows stay within a slice,
    and the totals of the preceding slices are added as an offset.
    """

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    materialized = materialize(rows.withColumn("_id", monotonically_increasing_id()))
    join_key = struct(*slice_key, *by).alias("_run")
    group_window = Window.partitionBy(*by).orderBy(*slice_key)
    slice_window = Window.partitionBy(*slice_key, *by).orderBy("_id")
    offset_exprs = [
        sum_preceding(F.sum(value), group_window).alias(name)
        for name, value in value_exprs.items()
    ]
    offsets = materialized.groupBy(*slice_key, *by).agg(
        struct(*offset_exprs).alias("_offsets")
    )
    return (
        materialized.withColumns(
            {
                name: sum_preceding(value, slice_window)
                for name, value in value_exprs.items()
            }
        )
        .select("*", join_key)
        .join(broadcast_or_materialize(offsets.select(join_key, "_offsets")), "_run")
        .withColumns({name: col(name) + col("_offsets")[name] for name in value_exprs})
        .drop("_run", "_id", "_offsets")
    )


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Order,
    n: int,
    position_col: str,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Keep the first ``n`` rows of each group, with a zero-based row number in ``position_col``.

    Up to its window group limit threshold, Spark limits each group to ``n`` rows per task before
    the shuffle. If more than ``fan_in`` tasks would feed one reducer, their results are first
    merged and limited in batches of ``fan_in`` tasks. Larger limits fall back to :func:`number_rows`.
    """

    def take_top_n(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(position_col, row_number).filter(
            f"{position_col} <= {n}"
        )

    exceeds_fan_in = estimate_task_count(rows) > fan_in
    if not by and not exceeds_fan_in:
        rows = rows.orderBy(*order_by).limit(n)
    elif n > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return number_rows(rows, by, order_by, position_col).filter(
            f"{position_col} < {n}"
        )
    elif exceeds_fan_in:
        batched = rows.withColumn(
            "_tasks", F.expr(f"spark_partition_id() DIV {fan_in}")
        )
        rows = take_top_n(batched, [*by, "_tasks"]).drop("_tasks")
    return take_top_n(rows, by).withColumn(position_col, F.expr(f"{position_col} - 1L"))


def with_median(
    rows: DataFrame, by: Sequence[str], value_col: str, output_col: str, spread_by: str
) -> DataFrame:
    """Add the exact median of each group's non-null values.

    ``spread_by`` is a tiebreaker, unique within a group, so equal values can span partitions. Large
    groups take two passes over the input, so materialize it first if it is expensive to compute.
    """
    if _can_use_plain_window(rows, by):
        return rows.withColumn(
            output_col, median(value_col).over(Window.partitionBy(*by))
        )
    non_null_rows = rows.select(*by, value_col, spread_by).filter(
        f"{value_col} IS NOT NULL"
    )
    group_key = struct(*by).alias("_group")
    medians = (
        _number_rows_by_range(
            non_null_rows, by, [value_col, spread_by], "_position", "_size"
        )
        .filter("_position IN ((_size - 1) DIV 2, _size DIV 2)")
        .groupBy(group_key)
        .agg(median(value_col).alias(output_col))
    )
    return (
        rows.select("*", group_key)
        .join(broadcast_or_materialize(medians), "_group", "left")
        .drop("_group")
    )


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a lookup table with unique keys to rows whose join key may be heavily skewed.

    Small tables are broadcast. Otherwise, rows are salted by ``spread_by`` and each lookup row is
    replicated only for its key's salts: hot keys span all tasks at no extra cost to ordinary keys.
    """
    if fits_broadcast_threshold(table):
        return rows.join(broadcast(table), [*key], "left")
    num_salts = get_shuffle_partitions(rows)
    salted_rows = rows.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({spread_by}), {num_salts})")
    )
    salted_table = salted_rows.select(*key, "_salt").distinct().join(table, [*key])
    return salted_rows.join(salted_table, [*key, "_salt"], "left").drop("_salt")


def _window_row_number(by: Sequence[str], order_by: Order) -> Column:
    return (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)).cast("bigint")
        - 1
    )


def _number_rows_by_range(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Order,
    position_col: str,
    size_col: str | None = None,
) -> DataFrame:
    sliced = rows.orderBy(*by, *order_by).withColumn("_slice", spark_partition_id())
    return number_sliced_rows(sliced, by, ["_slice"], position_col, size_col).drop(
        "_slice"
    )


def _can_use_plain_window(rows: DataFrame, by: Sequence[str]) -> bool:
    """Return whether every group is known to fit in one task.

    Returns False for inputs with many tasks, where counting the groups is not worth an extra pass.
    """
    if not by:
        return False
    if fits_broadcast_threshold(rows):
        return True
    max_group_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS))
    )
    if max_group_rows == 0 or estimate_task_count(rows) > FAN_IN:
        return False
    return rows.groupBy(*by).count().filter(f"count > {max_group_rows}").isEmpty()
