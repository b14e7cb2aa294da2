"""Deduplicate runs of lines with a suffix array, using only DataFrame operations.

Each document is encoded as a sequence of line ids. A line that occurs once cannot be part of a
duplicate, so it leaves a gap and only repeated lines are indexed. Suffixes that start with the same
run of lines form an interval of the suffix array, which ends where the longest common prefix (LCP)
drops below the run length. The earliest suffix in an interval is the original; the rest are
duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelrank.llm.corpus import (
    TEXT,
    document_key,
    join_documents,
    join_summary,
    unique_column_name,
    store,
)
from panelrank.llm.suffix_array import build_suffix_array, with_nearest_non_null

MIN_LINES = 3
MIN_CHARS = 30
MIN_OCCURRENCES = 10
MIN_SHARE = 0.002


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_occurrences: int = MIN_OCCURRENCES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Remove duplicate runs of whole lines from ``text``, keeping the first occurrence.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters. A shorter
    line qualifies on its own as boilerplate if it contains a letter or digit and occurs at least
    ``min_occurrences`` times in the corpus and ``min_share`` times per document on average. The
    relative threshold keeps larger corpora from losing more coincidental repeats. Closing braces
    and blank lines are removed only as part of a longer duplicate. Lines are split on line feeds
    and compared exactly, at any length. Occurrences are ordered by document id, then start position.

    All rows are returned with a ``removed_runs`` column listing the 0-based start ``position`` and
    length ``n_lines`` of each maximal removed run. Null texts stay null, and a text with all lines
    removed becomes empty. Null ids sort last. Rows with the same id and text are treated as one
    document and get the same result. An empty input gives an empty result.
    """
    if min_lines < 1:
        raise ValueError(f"a run needs at least one line, not {min_lines}")
    symbols = _assign_line_ids(docs, min_lines, min_chars, min_occurrences, min_share)
    suffixes = build_suffix_array(symbols, max_lcp=min_lines)
    duplicate_lines = _find_duplicate_runs(suffixes, min_lines).select(
        "doc", explode(expr("sequence(position, position + depth - 1)")).alias("line")
    )
    doc_window = Window.partitionBy("doc").orderBy("line")
    merged_runs = (
        duplicate_lines.withColumn(
            "stretch", col("line") - dense_rank().over(doc_window)
        )
        .groupBy("doc", "stretch")
        .agg(
            expr("min(line) AS position"), expr("max(line) - min(line) + 1 AS n_lines")
        )
    )
    return _remove_runs(docs, merged_runs)


def _assign_line_ids(
    docs: DataFrame,
    min_lines: int,
    min_chars: int,
    min_occurrences: int,
    min_share: float,
) -> DataFrame:
    """Return each repeated line's id (``symbol``) and minimum qualifying run length (``least_run``).

    A line flagged as ``boilerplate`` also qualifies on its own.
    """
    # Use a 128-bit hash because 64 bits would collide in a corpus of billions of lines.
    digest = [xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")]
    is_short_text = (length("line") < min_chars) & col("line").rlike(r"[\p{L}\p{N}]")
    lines = store(
        docs.select(document_key().alias("doc"), TEXT)
        .select("doc", posexplode(split(TEXT, "\n")).alias("position", "line"))
        .withColumn("short_text", is_short_text)
        .select("doc", "position", *digest, length("line").alias("chars"), "short_text")
        .withColumn("number", monotonically_increasing_id())
    )
    n_documents = lines.filter("position = 0").select("doc").distinct().count()
    boilerplate_threshold = max(min_occurrences, min_share * n_documents)
    boilerplate = (
        lines.filter("short_text")
        .groupBy("high", "low")
        .agg(
            (count_distinct("doc", "position") >= boilerplate_threshold).alias(
                "boilerplate"
            )
        )
        .filter("boilerplate")
    )
    line_ids = (
        lines.groupBy("high", "low")
        .agg(F.min("number").alias("symbol"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .join(boilerplate, ["high", "low"], "left")
    )
    doc_window = Window.partitionBy("doc").orderBy("position")
    too_short = [
        (F.sum("chars").over(doc_window.rangeBetween(0, lookahead)) < min_chars).cast(
            "int"
        )
        for lookahead in range(min_lines - 1)
    ]
    min_run_length = sum(too_short, lit(1)).alias("least_run")
    return (
        join_summary(lines, line_ids, "high", "low")
        .dropDuplicates(["doc", "position"])
        .select("doc", "position", "symbol", min_run_length, "boilerplate")
    )


def _find_duplicate_runs(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return the suffixes whose first ``depth`` lines are a qualifying duplicate of an earlier run.

    Longer duplicates are covered by the overlapping ``min_lines``-line duplicates at each of their
    positions, so deeper intervals can be skipped.
    """
    # A slice's last suffix may start intervals of any depth. If it doesn't, they are singletons.
    next_lcp = lead("lcp", default=min_lines).over(
        Window.partitionBy("slice").orderBy("place")
    )
    members = (
        suffixes.withColumn("deepest", greatest("lcp", next_lcp))
        .withColumn("shallowest", expr("IF(boilerplate, 1, least_run)"))
        .filter("deepest >= shallowest")
        .withColumn("depth", explode(sequence("shallowest", "deepest")))
        .filter("depth = shallowest OR depth >= least_run")
        .select("doc", "position", "slice", "place", "lcp", "depth")
    )
    interval_start = when(col("lcp") < col("depth"), col("place"))
    members = store(
        with_nearest_non_null(members, "interval", interval_start, by=["depth"]).select(
            "doc",
            "position",
            "depth",
            coalesce(interval_start, "interval").alias("interval"),
        )
    )
    location = struct("doc", "position")
    originals = members.groupBy("depth", "interval").agg(
        F.min(location).alias("original")
    )
    return join_summary(members, originals, "depth", "interval").filter(
        location != col("original")
    )


def _remove_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    sorted_runs = sort_array(collect_list(struct("position", "n_lines")))
    runs_by_doc = runs.groupBy("doc").agg(sorted_runs.alias("removed_runs"))
    lines_col = unique_column_name(docs, "lines")
    removed_sql = "flatten(transform(removed_runs, r -> sequence(r.position, r.position + r.n_lines - 1)))"
    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), expr(removed_sql)
    )
    deduped_text = array_join(
        transform(retained_positions, lambda n: get(lines_col, n)), "\n"
    )
    return (
        join_documents(docs, runs_by_doc)
        .withColumn(lines_col, when(isnotnull("removed_runs"), split(TEXT, "\n")))
        .withColumn(TEXT, when(isnull(lines_col), col(TEXT)).otherwise(deduped_text))
        .withColumn("removed_runs", coalesce("removed_runs", array()))
        .drop(lines_col)
    )
