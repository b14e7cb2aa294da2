"""Profile feature and score distributions, each in one pass that shuffles only partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit, percentile_approx, posexplode

from panelrank.columns import DATE, LABEL, SCORE
from panelrank.functions.statistics import pearson
from panelrank.session import create_local_dataframe

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def profile_features(labelled_rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's value and null counts, min, max, mean and label correlation."""
    profiles = (
        _unpivot_features(labelled_rows, features, [LABEL])
        .groupBy("feature_no")
        .agg(
            expr("count(value) AS n_values"),
            expr("count(*) - count(value) AS n_nulls"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("avg(value) AS mean_value"),
            pearson("value", LABEL).alias("label_pearson"),
        )
    )
    spark = labelled_rows.sparkSession
    feature_names = create_local_dataframe(
        spark, enumerate(features), "feature_no int, feature string"
    )
    named_profiles = feature_names.join(profiles, "feature_no", "left").drop(
        "feature_no"
    )
    return named_profiles.fillna(0, ["n_values", "n_nulls"])


def approximate_quantiles(
    rows: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return the exact value count and approximate quantile per group, feature and percentile."""
    probabilities = [pct / 100 for pct in percentiles]
    return (
        _unpivot_features(rows, features, by)
        .groupBy(*by, "feature_no")
        .agg(
            expr("count(value) AS n_values"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumn("feature", get(lit(list(features)), "feature_no"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .selectExpr(
            *by, "feature", "pct", "n_values", "quantiles[place] AS approx_value"
        )
    )


def approximate_daily_median(
    scores: DataFrame, score_col: str = SCORE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the score count and approximate median per date, without sorting."""
    return (
        scores.dropna(subset=[score_col])
        .groupBy(*by, DATE)
        .agg(
            expr("count(*) AS n_scores"),
            expr(
                f"approx_percentile({score_col}, 0.5D, {QUANTILE_ACCURACY}) AS approx_median"
            ),
        )
    )


def _unpivot_features(
    rows: DataFrame, features: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per value. Codegen handles a narrow aggregate, but not one over all columns."""
    cast_exprs = ", ".join(f"double({name})" for name in features)
    return rows.selectExpr(
        *id_cols, f"posexplode(array({cast_exprs})) AS (feature_no, value)"
    )
