"""Suffix array and longest common prefix (LCP) construction by prefix doubling on DataFrames.

The input has one row per ``symbol`` at a ``position`` in a ``doc``. Positions may have gaps. A
suffix ends at the next gap or at the end of its document.

Suffixes are sorted by a *key* that encodes a prefix. Appending the key of the suffix that starts
right after that prefix doubles its length, and needs only rows from the same document. After a few
doublings the keys are ranked globally, and doubling continues on the ranks instead of the symbols
(Dementiev et al., "Better External Memory Suffix Array Construction", 2008). A key therefore holds
8 symbols, then the ranks of the next 7 blocks of 8, then of the next 7 blocks of 64, and so on.

A contiguous segment is excluded from later iterations once its keys cover it fully. Sorts use range
partitioning and break ties by document and position. This avoids skew: even a suffix that starts a
third of all documents is distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from panelrank.llm.corpus import store

_DOUBLINGS_PER_RANKING = 3
_BLOCKS = 2**_DOUBLINGS_PER_RANKING
_SUFFIX_COLUMNS = ("doc", "position", "length", "key")


def build_suffix_array(symbols_df: DataFrame, max_lcp: int = 2**31 - 1) -> DataFrame:
    """Return one suffix per input row, with its sort position (``place``) and ``lcp``.

    Suffixes are sorted on their full contents. ``lcp`` is the length of the prefix shared with the
    previous suffix, capped at ``max_lcp``. ``place`` is monotonically increasing but not
    consecutive. ``slice`` is the shuffle partition id, and covers a contiguous range of suffixes.
    """
    # Materialise the result, since recomputing it could change the range partition boundaries.
    suffixes_df = store(
        _with_keys(symbols_df)
        .orderBy("key", "doc", "position")
        .withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    return _with_lcp(suffixes_df, max_lcp).select(
        *symbols_df.columns, "slice", "place", "lcp"
    )


def with_nearest_non_null(
    suffixes_df: DataFrame,
    col_name: str,
    value: Column,
    by: Sequence[str] = (),
    after: bool = False,
) -> DataFrame:
    """Add the nearest non-null ``value`` before (or ``after``) each suffix in its ``by`` group.

    Windows are partitioned by slice, with boundary values carried across slices by a broadcast
    join. That table has one row per group and slice, so the partition count bounds its size.
    """
    df = suffixes_df.withColumn(col_name, value)
    direction, boundary_agg = (desc, min_by) if after else (asc, max_by)

    def last_non_null(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
        return last(col_name, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    boundary_df = (
        df.groupBy(*by, "slice")
        .agg(
            boundary_agg(col_name, when(isnotnull(col_name), col("place"))).alias(
                col_name
            )
        )
        .repartition(1)
        .select(*by, "slice", last_non_null(by, "slice").alias("handed_on"))
    )
    return (
        df.withColumn(col_name, last_non_null([*by, "slice"], "place"))
        .join(broadcast(boundary_df), [*by, "slice"])
        .withColumn(col_name, coalesce(col_name, "handed_on"))
        .drop("handed_on")
    )


def _with_keys(symbols_df: DataFrame) -> DataFrame:
    """Add each suffix's ``length`` and a sort ``key`` that covers the whole suffix."""
    doc_window = Window.partitionBy("doc").orderBy("position")
    segment_window = Window.partitionBy("doc", "stretch")
    df = symbols_df.withColumn(
        "stretch", col("position") - row_number().over(doc_window)
    ).select(
        *symbols_df.columns,
        count("*").over(segment_window).alias("stretch_length"),
        (F.max("position").over(segment_window) - col("position") + 1).alias("length"),
        array("symbol").alias("key"),
        col("symbol").alias("rank"),
    )
    df = store(_double_prefix_keys(df, 1))
    prefix_len = _BLOCKS
    max_len = df.agg(F.max("length")).first()[0] or 0
    completed_df = df.filter(col("stretch_length") <= prefix_len)
    while prefix_len < max_len:
        df = df.filter(col("stretch_length") > prefix_len)
        ranks_df = (
            df.filter(col("stretch_length") - col("length") >= prefix_len)
            .select("key")
            .distinct()
            .orderBy("key")
            .withColumn("rank", monotonically_increasing_id())
        )
        df = store(_double_prefix_keys(df.join(ranks_df, "key", "left"), prefix_len))
        prefix_len *= _BLOCKS
        completed_df = completed_df.unionByName(
            df.filter(col("stretch_length") <= prefix_len)
        )
    return completed_df.drop("stretch_length")


def _double_prefix_keys(df: DataFrame, prefix_len: int) -> DataFrame:
    """Extend ranked keys of ``prefix_len`` symbols by doubling until the next global ranking."""
    doc_window = Window.partitionBy("doc").orderBy("position")
    df = df.withColumn("ranks", array("rank"))
    for _ in range(_DOUBLINGS_PER_RANKING):
        doubled_ranks = concat("ranks", lead("ranks", prefix_len).over(doc_window))
        exceeds_prefix = col("length") > prefix_len
        df = df.withColumn(
            "ranks", when(exceeds_prefix, doubled_ranks).otherwise(col("ranks"))
        )
        prefix_len *= 2
    key = concat("key", F.slice("ranks", 2, _BLOCKS))
    return df.withColumn("key", key).drop("rank", "ranks")


def _with_lcp(suffixes_df: DataFrame, max_lcp: int) -> DataFrame:
    """Add each suffix's ``lcp`` with the previous suffix in sort order.

    Comparing two keys gives the number of whole blocks their suffixes share. Both suffixes advance
    past those blocks and are compared again at smaller block sizes until a symbol differs.
    """
    pairs_df = with_nearest_non_null(
        suffixes_df.withColumn("own", struct(*_SUFFIX_COLUMNS)), "other", col("own")
    )
    pairs_df = _extend_lcp(pairs_df.withColumn("lcp", lit(0)), max_lcp)
    if max_lcp <= _BLOCKS:
        return pairs_df
    pairs_df = store(pairs_df)
    completed_df = pairs_df.filter("NOT goes_on")
    while (pairs_df := pairs_df.filter("goes_on")).count():
        for side in ("own", "other"):
            join_key = struct("doc", "position").alias(f"{side}_origin")
            lookup_df = suffixes_df.select(
                join_key, struct(*_SUFFIX_COLUMNS).alias(side)
            )
            pairs_df = pairs_df.join(lookup_df, f"{side}_origin")
        pairs_df = store(_extend_lcp(pairs_df, max_lcp))
        completed_df = completed_df.unionByName(pairs_df.filter("NOT goes_on"))
    return completed_df


def _extend_lcp(pairs_df: DataFrame, max_lcp: int) -> DataFrame:
    """Extend ``lcp`` by the blocks ``own`` and ``other`` share, and record where to resume."""
    key_matches = zip_with(
        "own.key", "other.key", lambda left, right: left.eqNullSafe(right)
    )
    first_mismatch = array_position(array_append(key_matches, False), False)
    n_equal, skip = col("n_equal"), col("skip")
    block_len = F.pow(_BLOCKS, floor((n_equal - 1) / (_BLOCKS - 1)))
    matched_len = ((n_equal - 1) % (_BLOCKS - 1) + 1) * block_len
    max_skip = least("own.length", "other.length", max_lcp - col("lcp"))
    next_positions = {
        f"{side}_origin": expr(
            f"struct({side}.doc, {side}.position + skip AS position)"
        )
        for side in ("own", "other")
    }
    return (
        pairs_df.withColumn("n_equal", coalesce(first_mismatch - 1, lit(0)))
        .withColumn("skip", least(matched_len, max_skip).cast("int"))
        .withColumn("goes_on", (skip >= _BLOCKS) & (skip < max_skip))
        .withColumns({"lcp": col("lcp") + skip, **next_positions})
        .drop("own", "other", "n_equal", "skip")
    )
