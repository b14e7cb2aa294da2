"""Rolling means and standard deviations over windows of bars.

Spark recomputes a sliding frame for every row, so the cost grows with the window length. To reduce
it, only a short *block* of bars is aggregated, and each window combines shifted block aggregates.
All statistics in one call share the same two window passes.
"""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

_AGGREGATES = ("count", "sum", "var_pop", "max")
_MIN_VALUES = {"mean": 1, "std": 2}


class RollingSpec(NamedTuple):
    """A rolling mean or sample standard deviation of a column's non-null values over ``span`` bars.

    The result is NULL if the window has fewer than ``min_values`` non-null values.
    """

    statistic: Literal["mean", "std"]
    column: str
    span: int
    min_values: int


def with_rolling(
    bars: DataFrame,
    statistics: Mapping[str, RollingSpec],
    sequence: str,
    following: bool = False,
) -> DataFrame:
    """Add a column for each of ``statistics``, using the SQL window specification ``sequence``.

    Each window ends at the current bar or, if ``following`` is set, starts at the next row.
    """
    block_length = _choose_block_length({spec.span for spec in statistics.values()})
    offset_fn = "lag"
    frame = f"{block_length - 1} PRECEDING"
    if following:
        offset_fn = "lead"
        frame = f"BETWEEN 1 FOLLOWING AND {block_length} FOLLOWING"
    over_clause = f"OVER ({sequence} ROWS {frame})"

    agg_exprs = {}
    block_exprs = {}
    shifted_exprs = {}
    combined_exprs = {}
    result_exprs = {}
    for name, (statistic, column, span, min_values) in statistics.items():
        for aggregate in _AGGREGATES:
            agg_exprs[f"_{column}_{aggregate}"] = (
                f"{aggregate}(double({column})) {over_clause}"
            )
        blocks = [_Block.named(f"_{column}_{n}") for n in range(span // block_length)]
        block_exprs.update(zip(blocks[0], _Block.from_aggregates(f"_{column}")))
        for n, block in enumerate(blocks[1:], 1):
            for target, source in zip(block, blocks[0]):
                shifted_exprs[target] = (
                    f"{offset_fn}({source}, {n * block_length}, 0D) OVER ({sequence})"
                )
        size = f"_{column}_size_{span}"
        mean = f"_{column}_mean_{span}"
        combined_exprs[size] = _sum_sql(block.size for block in blocks)
        total = _sum_sql(block.sum for block in blocks)
        combined_exprs[mean] = (
            f"coalesce(try_divide({total}, {combined_exprs[size]}), 0D)"
        )
        value = (
            mean if statistic == "mean" else _combined_stddev_sql(blocks, size, mean)
        )
        result_exprs[name] = (
            f"IF({size} >= {max(min_values, _MIN_VALUES[statistic])}, {value}, NULL)"
        )

    passthrough_cols = [
        f"`{name}`" for name in bars.columns if name not in result_exprs
    ]
    for exprs in (agg_exprs, block_exprs, shifted_exprs, combined_exprs):
        bars = bars.selectExpr("*", *_alias_expressions(exprs))
    return bars.selectExpr(*passthrough_cols, *_alias_expressions(result_exprs))


class _Block(NamedTuple):
    """SQL expressions for a block's count, sum, mean and sum of squared deviations.

    All are 0 for an empty block, because NULL checks would push the generated code past the JVM's
    compilation size limit.
    """

    size: str
    sum: str
    mean: str
    squares: str

    @classmethod
    def named(cls, prefix: str) -> "_Block":
        return cls(*[f"{prefix}_{field}" for field in cls._fields])

    @classmethod
    def from_aggregates(cls, prefix: str) -> "_Block":
        count, total, variance, maximum = (
            f"{prefix}_{aggregate}" for aggregate in _AGGREGATES
        )
        # When all values are equal, use the max as the mean: sum / count can add rounding error.
        mean = f"IF({variance} = 0, {maximum}, try_divide({total}, {count}))"
        exprs = (f"double({count})", total, mean, f"{count} * {variance}")
        return cls(*[f"coalesce({expr}, 0D)" for expr in exprs])


def _combined_stddev_sql(blocks: Sequence[_Block], size: str, mean: str) -> str:
    """Build SQL for the sample standard deviation from within- and between-block sums of squares.

    The last term corrects for rounding error in ``mean``, so equal values give exactly 0.
    """
    within = _sum_sql(block.squares for block in blocks)
    between = _sum_sql(
        f"{block.size} * pow({block.mean} - {mean}, 2)" for block in blocks
    )
    error = _sum_sql(f"{block.size} * ({block.mean} - {mean})" for block in blocks)
    return f"sqrt(greatest({within} + {between} - pow({error}, 2) / {size}, 0D) / ({size} - 1))"


def _choose_block_length(spans: Collection[int]) -> int:
    """Return the common divisor of ``spans`` that minimises the bars and shifts per row."""
    span_gcd = math.gcd(*spans)
    divisors = (length for length in range(span_gcd, 0, -1) if span_gcd % length == 0)
    return min(divisors, key=lambda length: length + max(spans) // length)


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in columns.items()]
