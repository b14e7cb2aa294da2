"""Hash-based passage deduplication, across and within documents.

Lines or paragraphs (units) are normalised and grouped by digest over the whole corpus, and only the
first occurrence is kept. This misses passages pasted into the middle of a line, so sliding word
windows over the full original text are deduplicated too, and spans found by either pass are
removed. One window per word is too many to shuffle, so only windows whose anchor occurs more than
once are hashed. This filter misses no duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from panelrank.llm.batches import Columns, annotate, to_list_array, offsets_of
from panelrank.llm.corpus import (
    DOC_ID,
    TEXT,
    document_key,
    join_documents,
    unique_column_name,
    store,
)
from panelrank.llm.passages import Passages, PassageSettings, Span, remove_spans

_SPAN_FIELDS = "start: int, stop: int"
_WINDOW_FIELDS = {"first": "int", "digest": "long", "anchor": "int", "again": "boolean"}


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    rank: Column | None = None,
) -> DataFrame:
    """Keep only the first occurrence of each unit and each long passage in ``text``.

    Case, spacing and punctuation are ignored. Occurrences are ordered by ``rank`` (e.g. source
    priority; nulls last), then by id (nulls last), then by position.

    Every row is returned, with ``removed_spans``: code point offsets ``[start, stop)`` into the
    original text. Null text stays null, and fully removed text becomes empty. Rows with the same id
    and text are treated as one document, get the same result and must have the same rank.
    Texts are searched in full regardless of length. Empty input returns no rows.
    """
    rank = lit(0) if rank is None else rank
    rank_key = struct(rank.isNull().alias("absent"), rank.alias("value"))
    ranked_docs = docs.select(DOC_ID, TEXT, rank_key.alias("rank"))

    units = _extract_units(ranked_docs, settings)
    duplicate_units = _find_duplicate_units(units)
    removals = duplicate_units.groupBy("doc").agg(
        collect_set(struct("start", "stop")).alias("units")
    )
    if settings.window_words:
        removals = removals.join(
            _find_duplicate_windows(docs, _find_candidate_documents(units), settings),
            "doc",
            "full",
        )
    else:
        removals = removals.withColumn("windows", array().cast("array<int>"))
    removals = store(
        removals.select("doc", struct("units", "windows").alias("removed_spans"))
    )
    return _apply_span_removals(docs, removals, settings)


def _extract_units(ranked_docs: DataFrame, settings: PassageSettings) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> Columns:
        return [[Passages(text, settings).units() for text in batch[TEXT].to_pylist()]]

    schema = (
        f"units array<struct<{_SPAN_FIELDS}, digest: binary, anchors: array<long>>>"
    )
    doc_units = annotate(ranked_docs, split_batch, schema).select(
        "rank", document_key().alias("doc"), "units"
    )
    return store(doc_units.select("rank", "doc", inline("units")))


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    sort_key = struct("rank", "doc", "start")
    occurrences = _with_first_occurrence(
        units.filter("digest IS NOT NULL"), ["digest"], sort_key
    )
    return occurrences.filter(sort_key != col("earliest")).select(
        "doc", "start", "stop"
    )


def _find_candidate_documents(units: DataFrame) -> DataFrame:
    """Return documents with duplicated ``anchors``, with ``place`` increasing in rank order."""
    anchors = units.select("rank", "doc", explode("anchors").alias("anchor"))
    duplicate_anchors = store(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = (
        anchors.join(duplicate_anchors.hint("shuffle_hash"), "anchor")
        .groupBy("doc")
        .agg(F.min("rank").alias("rank"), collect_set("anchor").alias("anchors"))
    )
    sorted_candidates = store(candidates).orderBy("rank", "doc").drop("rank")
    return store(sorted_candidates.withColumn("place", monotonically_increasing_id()))


def _find_duplicate_windows(
    docs: DataFrame, candidates: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the starting word indices of each document's ``windows`` that occurred earlier."""

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        window_arrays = [
            Passages(text, settings).windows(anchors) for text, anchors in rows
        ]
        structs = pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*window_arrays))), list(_WINDOW_FIELDS)
        )
        return [
            to_list_array(
                structs, offsets_of([len(starts) for starts, *_ in window_arrays])
            )
        ]

    schema = (
        f"windows array<struct<{', '.join(map(': '.join, _WINDOW_FIELDS.items()))}>>"
    )
    texts = join_documents(docs.select(DOC_ID, TEXT), candidates, "inner")
    doc_windows = annotate(texts, extract_windows, schema, ["anchors"])
    windows = store(doc_windows.select("place", inline("windows")))
    return (
        _with_first_occurrence(windows, ["digest", "anchor"], col("place"))
        .filter("again OR place != earliest")
        .groupBy("place")
        .agg(collect_set("first").alias("windows"))
        .join(candidates.select("place", "doc"), "place")
    )


def _with_first_occurrence(
    occurrences: DataFrame, key_cols: list[str], sort_key: Column
) -> DataFrame:
    """Return all rows with duplicated keys, adding each key's minimum ``sort_key`` as ``earliest``.

    Partial aggregation reduces each key to one row per task before the shuffle. The result is
    materialised so that the join back gets its own shuffles, where Spark can split skewed keys.
    """
    duplicate_keys = (
        occurrences.groupBy(*key_cols)
        .agg(F.min(sort_key).alias("earliest"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    return occurrences.join(
        store(duplicate_keys.drop("occurrences")).hint("shuffle_hash"), key_cols
    )


def _apply_span_removals(
    docs: DataFrame, removals: DataFrame, settings: PassageSettings
) -> DataFrame:
    def deduplicate_text(
        text: pa.Scalar, removal: dict | None
    ) -> tuple[str | None, list[Span]]:
        if removal is None:
            return None, []
        text = text.as_py()
        spans = _spans(removal["units"])
        if removal["windows"]:
            spans += Passages(text, settings).spans_of(removal["windows"])
        return remove_spans(text, spans)

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        return list(
            zip(*map(deduplicate_text, batch[TEXT], batch["removed_spans"].to_pylist()))
        )

    deduplicated_col = unique_column_name(docs, "shortened")
    schema = f"{deduplicated_col} string, removed_spans array<struct<{_SPAN_FIELDS}>>"
    return (
        annotate(
            join_documents(docs, removals), deduplicate_batch, schema, ["removed_spans"]
        )
        .withColumn(TEXT, coalesce(deduplicated_col, TEXT))
        .drop(deduplicated_col)
    )


def _spans(span_structs: list[dict] | None) -> list[Span]:
    return [(span["start"], span["stop"]) for span in span_structs or []]
