"""DataFrame size estimates that do not trigger a job. Operators use them to choose a plan."""

import math
import re

from pyspark.sql import DataFrame

_BYTE_SIZE_PATTERN = re.compile(r"(-?\d+)([kmgtp]?)b?")
_UNITS = ("", "k", "m", "g", "t", "p")
# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Whether every table behind a frame is within ``spark.sql.autoBroadcastJoinThreshold``.

    What Spark would copy to every executor also fits one task. A source of unknown size counts
    as large.
    """
    return _largest_source_bytes(df) <= _get_conf_bytes(
        df, "spark.sql.autoBroadcastJoinThreshold"
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the maximum task count for ``df``, either in its scan or after a shuffle."""
    return max(count_full_splits(df), get_shuffle_partitions(df))


def count_full_splits(df: DataFrame) -> int:
    """Return the number of full input splits in the largest source of ``df``."""
    return _largest_source_bytes(df) // _get_conf_bytes(
        df, "spark.sql.files.maxPartitionBytes"
    )


def task_count_for_size(df: DataFrame, max_task_bytes: int) -> int | None:
    """Return a task count that gives each task at most ``max_task_bytes`` of the largest source.

    The count is rounded up to a multiple of the default parallelism. Return ``None`` if the source
    fits in one task or its size is unknown.
    """
    source_bytes = _largest_source_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if not max_task_bytes < source_bytes < _UNKNOWN_BYTES:
        return None
    return parallelism * math.ceil(source_bytes / (max_task_bytes * parallelism))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_conf_bytes(df: DataFrame, conf_key: str) -> int:
    number, unit = _BYTE_SIZE_PATTERN.fullmatch(
        df.sparkSession.conf.get(conf_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** _UNITS.index(unit)


def _largest_source_bytes(df: DataFrame) -> int:
    """Return the largest source size shown by ``explain("cost")``. PySpark has no API for this."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
