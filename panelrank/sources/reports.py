"""Writers for run outputs. Each has a fixed name in the run's folder and is overwritten on rerun."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, struct

from panelrank.columns import KEY, RANK, TEMPLATE_SEQ
from panelrank.operators.validation import CHECKS, compute_ranking_checks, require_valid
from panelrank.sources.layouts import RANKING_LAYOUT
from panelrank.sources.single_file import write_single_file
from panelrank.storage import claim_output_path, materialize, read_text, write_text

RANKING = "ranking"
RANKING_FILE = "ranking.csv"
IMPORTANCE = "feature_importance"
METRICS = "metrics"
FEATURE_NAMES = "feature_names.json"

_NESTED_CHECKS = "submission_checks"


def write_ranking(
    ranking: DataFrame, folder: str, single_file: bool = False
) -> DataFrame:
    """Validate a ranking, write it as CSV in ``template_seq`` order and return the check results.

    Nothing is written if a check fails. Rows are ordered across the part files in ``ranking`` by
    file name. With ``single_file``, all rows are written to ``ranking.csv`` regardless of size.
    """
    checks = materialize(compute_ranking_checks(ranking.select(*KEY, RANK)))
    require_valid(checks)
    output_df = ranking.orderBy(TEMPLATE_SEQ).selectExpr(
        *[f"string({column.name}) AS {column.header}" for column in RANKING_LAYOUT]
    )
    if single_file:
        lines = output_df.select(concat_ws(",", *output_df.columns))
        write_single_file(lines, ",".join(output_df.columns), folder, RANKING_FILE)
    else:
        output_df.write.csv(
            claim_output_path(ranking.sparkSession, folder, RANKING),
            "overwrite",
            header=True,
        )
    return checks.select(*CHECKS)


def write_importance(importance: DataFrame, folder: str) -> None:
    """Write a model's feature importances as CSV, most important first."""
    sorted_df = (
        importance.coalesce(1)
        .sortWithinPartitions("place")
        .select("feature", "importance")
    )
    sorted_df.write.csv(
        claim_output_path(sorted_df.sparkSession, folder, IMPORTANCE),
        mode="overwrite",
        header=True,
    )


def write_metrics(metrics: DataFrame, folder: str) -> DataFrame:
    """Write one JSON record per row, then read the records back and return them flattened.

    Ranking checks, if present, are nested in a struct. Missing metrics are written as explicit nulls.
    """
    has_checks = set(CHECKS) <= set(metrics.columns)
    records = metrics
    if has_checks:
        records = metrics.withColumn(_NESTED_CHECKS, struct(*CHECKS)).drop(*CHECKS)
    path = claim_output_path(metrics.sparkSession, folder, METRICS)
    records.write.json(path, mode="overwrite", ignoreNullFields=False)
    stored_df = metrics.sparkSession.read.json(path, records.schema)
    if has_checks:
        stored_df = stored_df.select("*", f"{_NESTED_CHECKS}.*")
    return stored_df.select(*metrics.columns)


def write_feature_names(
    spark: SparkSession, folder: str, features: Sequence[str]
) -> None:
    """Write the ordered feature column names of a stored table as JSON."""
    write_text(
        spark,
        claim_output_path(spark, folder, FEATURE_NAMES),
        json.dumps(list(features)),
    )


def read_feature_names(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Read the names written by :func:`write_feature_names`."""
    return tuple(json.loads(read_text(spark, f"{folder}/{FEATURE_NAMES}")))
