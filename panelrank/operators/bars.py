"""Clean raw price rows into bars: one row per date and security.

All per-security time series operations start here. After deduplication, a security has at most one
bar per calendar day, so windows partitioned by security are bounded regardless of data volume.
"""

import datetime
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelrank.columns import CODE, DATE, DELIVERY, KEY, LABEL, SEQ, TRADE_VALUES
from panelrank.functions.numeric import finite_or_null, finite_or_zero
from panelrank.operators.groups import deduplicate_by_key, find_hot_keys
from panelrank.sizes import fits_broadcast_threshold, task_count_for_size
from panelrank.storage import materialize

DATE_ASC_WINDOW = f"PARTITION BY {CODE} ORDER BY {DATE}"
DATE_DESC_WINDOW = f"PARTITION BY {CODE} ORDER BY {DATE} DESC"
IS_ON_TIME = f"{DELIVERY} = {DATE}"

# Exceeds any security's number of trading days, so most of these rows must be duplicates.
HOT_SECURITY_ROWS = 50_000
# Stored price bytes per task. The data expands to many times this size during window sorts.
PRICE_BYTES_PER_TASK = 12 << 20


def nullify_non_finite(
    rows: DataFrame, names: Iterable[str] | None = None
) -> DataFrame:
    """Replace NaN and infinities with NULL, by default in every double column."""
    if names is None:
        names = [name for name, dtype in rows.dtypes if dtype == "double"]
    return rows.withColumns({name: finite_or_null(name) for name in names})


def zero_non_finite(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace NULL, NaN and infinities with 0 in the given columns."""
    return rows.withColumns({name: finite_or_zero(name) for name in names})


def deduplicate_by_arrival(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the row with the lowest ``row_seq`` per date and security; nullify non-finite doubles.

    Works for both prices and scores. ``by`` lists additional key columns, such as the model.
    """
    return nullify_non_finite(deduplicate_by_key(rows.drop("row_id"), [*by, *KEY], SEQ))


def get_served_bars(feed: DataFrame) -> DataFrame:
    """Return the bars a daily job uses: the first row per key delivered on its trading date."""
    return deduplicate_by_arrival(feed.filter(IS_ON_TIME).drop(DELIVERY))


def merge_bars_by_security(
    *sources: DataFrame,
    sequence: str = DATE_ASC_WINDOW,
    hot_rows: int = HOT_SECURITY_ROWS,
) -> DataFrame:
    """Merge price sources into deduplicated bars, partitioned by security for downstream windows.

    Each key keeps one entire row, chosen by source order and then by lowest ``row_seq``.
    Deduplication shares the shuffle of the downstream windows, and also their sort if they use
    the same ``sequence``. Securities with more than about ``hot_rows`` rows are deduplicated
    beforehand to avoid skew. The partition count scales with the input size, which keeps memory
    per task bounded.
    """
    rows = union_all(
        _deduplicate_hot_keys(source.drop("row_id"), hot_rows).selectExpr(
            "*", f"{i} AS _priority"
        )
        for i, source in enumerate(sources)
    )
    if num_partitions := task_count_for_size(rows, PRICE_BYTES_PER_TASK):
        rows = rows.repartition(num_partitions, CODE)
    previous_date = expr(f"lag({DATE}) OVER ({sequence}, _priority, {SEQ})")
    bars = rows.withColumn("_previous", previous_date).filter(
        f"_previous IS DISTINCT FROM {DATE}"
    )
    return nullify_non_finite(bars.drop("_priority", "_previous"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled(bars: DataFrame) -> DataFrame:
    """Keep labelled bars. Apply after computing features, which also need the unlabelled bars."""
    return bars.filter(f"{LABEL} IS NOT NULL")


def complete(bars: DataFrame) -> DataFrame:
    """Keep bars with all OHLCV values and a label. Other columns may be NULL."""
    return bars.dropna(subset=[*TRADE_VALUES, LABEL])


def with_labels(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join labels on date and security. Unmatched rows get a NULL label."""
    return rows.join(
        deduplicate_by_arrival(prices.select(*KEY, SEQ, LABEL)).drop(SEQ),
        [*KEY],
        "left",
    )


def collect_distinct_dates(
    rows: DataFrame, date_col: str = DATE
) -> list[datetime.date]:
    """Collect sorted distinct dates. The result is bounded by the calendar, not the row count."""
    return sorted(row[0] for row in rows.select(date_col).dropna().distinct().collect())


def filter_by_dates(
    rows: DataFrame, dates: Sequence[datetime.date], date_col: str = DATE
) -> DataFrame:
    """Filter to the given dates, using a predicate that is pushed down to skip other files."""
    literals = ", ".join(f"DATE '{date}'" for date in dates)
    return rows.filter(f"{date_col} IN ({literals})" if dates else "false")


def collect_labelled_dates(prices: DataFrame) -> list[datetime.date]:
    """Collect the sorted dates that have a labelled bar, without a full shuffle of the prices.

    A date's first row always survives deduplication and nearly always has a label. Deduplication
    is needed only for dates where the first row has no label but another row does.
    """
    labels = nullify_non_finite(prices.select(*KEY, SEQ, LABEL))
    daily_stats = (
        labels.groupBy(DATE)
        .agg(
            expr(f"min_by({LABEL}, {SEQ}) AS first"),
            expr(f"count({LABEL}) AS n_labels"),
        )
        .filter("n_labels > 0")
        .collect()
    )
    confirmed_dates = [row[DATE] for row in daily_stats if row["first"] is not None]
    rows_to_check = filter_by_dates(
        labels, [row[DATE] for row in daily_stats if row["first"] is None]
    )
    return sorted(
        confirmed_dates
        + collect_distinct_dates(labelled(deduplicate_by_arrival(rows_to_check)))
    )


def trim_history(
    history: DataFrame, start_date: datetime.date, lookbacks: DataFrame, usual_need: int
) -> DataFrame:
    """Drop old history while preserving each security's required lookback.

    Keeps all rows from ``start_date`` onward and, for each code in ``lookbacks``, at least its
    last ``n_bars`` bars before that date. The last ``2 * usual_need`` dates cover most securities.
    Only the rest, such as those with long trading halts, keep older rows, which reduces the shuffle.
    """
    if fits_broadcast_threshold(history):
        return history
    prior_dates = collect_distinct_dates(history.filter(col(DATE) < start_date))
    if len(prior_dates) <= 2 * usual_need:
        return history
    is_recent = col(DATE) >= prior_dates[-2 * usual_need]
    recent_keys = (
        history.filter(is_recent & (col(DATE) < start_date)).select(*KEY).distinct()
    )
    codes_needing_history = (
        lookbacks.join(recent_keys.groupBy(CODE).count(), CODE, "left")
        .filter("coalesce(count, 0) < n_bars")
        .select(CODE)
    )
    older_rows = history.filter(~is_recent).join(
        materialize(codes_needing_history), CODE, "left_semi"
    )
    return history.filter(is_recent).unionByName(materialize(older_rows))


def _deduplicate_hot_keys(rows: DataFrame, hot_rows: int) -> DataFrame:
    """Deduplicate hot securities, or all securities if the input is small or too many are hot."""
    hot_codes = (
        None if fits_broadcast_threshold(rows) else find_hot_keys(rows, CODE, hot_rows)
    )
    if hot_codes is None:
        return deduplicate_by_key(rows, KEY, SEQ)
    is_hot = col(CODE).isin(hot_codes)
    non_hot_rows = rows.filter(~is_hot.eqNullSafe(True))
    return deduplicate_by_key(rows.filter(is_hot), KEY, SEQ).unionByName(non_hot_rows)
