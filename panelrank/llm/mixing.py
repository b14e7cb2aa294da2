"""Mix sources according to target weights, with exact word or token budgets.

Each document gets a hash-based random sort key. A range sort orders each source by that key, and a
distributed prefix sum counts the words before each document. A source's budget is split into whole
*epochs* and a remainder, which is sampled from the start of that order. Only sizes are sorted,
never texts. Sources of any size are distributed across tasks, and there can be any number of them.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from panelrank.llm.batches import Columns, annotate, split_words
from panelrank.llm.corpus import DOC_ID, TEXT, document_key, store
from panelrank.operators.groups import lookup, number_rows, with_prefix_sum

SOURCE = "source"

# Either a mapping by source name (unlisted sources get weight 0), or a sequence that is cycled over
# the sources in code point order.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixSettings:
    """Mix size as a multiple (``share``) of the corpus, capped at ``max_epochs`` per source."""

    share: float = 1.5
    max_epochs: int = 2
    seed: int = 42


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    size_column: str | None = None,
) -> DataFrame:
    """Compute how many words each row contributes to the mix across all epochs.

    Returns ``doc_id``; ``size``, the word count after splitting on ASCII whitespace; the source's
    ``source_size`` and ``target``; ``taken``; ``source``; and the keys ``doc`` and ``draw``. The
    budget is allocated to sources by weight. Any shortfall from a source capped at ``max_epochs``
    is redistributed to the others by weight. Per source, ``taken`` sums exactly to the rounded target.

    Texts are counted in full at any length; null or empty texts have size 0 and are never sampled.
    A null source is treated as a regular source and sorts last. Duplicate rows are counted
    separately. Extra columns are ignored, and an empty input gives an empty plan. The plan is
    deterministic for the same rows and seed, regardless of partitioning.

    If ``size_column`` is given, such as a tokenizer's ``n_tokens``, its unit replaces words
    throughout. Null or negative sizes are treated as 0.
    """
    doc_sizes = store(
        _with_size(docs, size_column)
        .select(
            DOC_ID, struct(SOURCE).alias("origin"), "size", document_key().alias("doc")
        )
        .withColumn("draw", xxhash64(lit(settings.seed), "doc"))
        # Add a tiebreaker so the range sort can spread duplicate rows across partitions.
        .withColumn("row", monotonically_increasing_id())
    )
    source_sizes = store(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    targets = store(_with_target(_with_weight(source_sizes, weights), settings))
    budget = "CAST(round(target) AS bigint)"
    partial_epoch = f"least(greatest({budget} % source_size - words_before, 0), size)"
    taken_sql = (
        f"IF(size = 0, 0, {budget} DIV source_size * size + {partial_epoch}) AS taken"
    )
    return (
        with_prefix_sum(
            doc_sizes, ["origin"], ["draw", "doc", "row"], "size", "words_before"
        )
        .transform(lookup, targets, ["origin"], spread_by="row")
        .selectExpr(
            DOC_ID,
            "size",
            "source_size",
            "target",
            taken_sql,
            "origin.*",
            "doc",
            "draw",
        )
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mix: ``doc_id``, ``source``, 0-based ``epoch``, ``n_words``, ``text`` and ``draw``.

    The document that exhausts a source's budget is truncated after its last sampled word. Sort by
    ``draw`` to shuffle sources and epochs together.
    """
    truncate_sql = (
        rf"regexp_extract({TEXT}, concat(r'\A(?>\s*\S+){{', n_words, '}}'), 0)"
    )
    return _explode_epochs(docs, plan, TEXT, "n_words", expr(truncate_sql))


def mix_tokens(encoded: DataFrame, plan: DataFrame) -> DataFrame:
    """Like :func:`mix_documents`, but with ``n_tokens`` and ``token_ids`` instead of words and text.

    ``encoded`` holds the documents with their ``token_ids``, and ``plan`` must be built from their
    token counts. Each source then contributes exactly its budget, however its words are tokenized.
    """
    truncated_ids = expr("slice(token_ids, 1, int(n_tokens))")
    return _explode_epochs(encoded, plan, "token_ids", "n_tokens", truncated_ids)


def _explode_epochs(
    docs: DataFrame,
    plan: DataFrame,
    content_col: str,
    count_col: str,
    truncated: Column,
) -> DataFrame:
    """Return one row per sampled document and epoch, using ``truncated`` for partial documents."""
    contents = docs.select(document_key().alias("doc"), content_col).dropDuplicates(
        ["doc"]
    )
    return (
        plan.filter("taken > 0")
        .join(contents, "doc")
        .withColumn("epoch", explode(expr("sequence(0, int((taken - 1) DIV size))")))
        .withColumn(count_col, expr("least(size, taken - epoch * size)"))
        .withColumn(
            content_col,
            when(col(count_col) < col("size"), truncated).otherwise(col(content_col)),
        )
        .select(
            DOC_ID,
            SOURCE,
            "epoch",
            count_col,
            content_col,
            xxhash64("draw", "epoch").alias("draw"),
        )
    )


def _with_size(docs: DataFrame, size_column: str | None) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> Columns:
        return [split_words(batch[TEXT])[1]]

    if size_column is None:
        return annotate(docs.select(DOC_ID, SOURCE, TEXT), count_words, "size long")
    size = greatest(col(size_column).cast("long"), lit(0))
    return docs.select(DOC_ID, SOURCE, TEXT, size.alias("size"))


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError(f"a mix needs weights, and none may be negative: {weights}")
    weight_array = lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        source_keys = [
            struct(lit(name).cast("string").alias(SOURCE)) for name in weights
        ]
        weight_index = array_position(array(*source_keys), col("origin")) - 1
    else:
        sources = number_rows(
            sources, [], [asc_nulls_last(f"origin.{SOURCE}")], "place"
        )
        weight_index = col("place") % len(values)
    weight = coalesce(get(weight_array, weight_index.cast("int")), lit(0.0))
    return sources.select("origin", "source_size", weight.alias("weight"))


def _with_target(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until no new source is capped.

    Each iteration runs one aggregation over the sources. Like Newton's method, it converges quickly.
    """
    capacity = col("source_size").cast("double") * settings.max_epochs

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0.0))

    level, prev_n_capped = 0.0, -1
    while level < math.inf:
        is_capped = col("weight") * level > capacity
        n_capped, corpus_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            sum_or_zero(col("source_size")),
            sum_or_zero(when(is_capped, capacity)),
            sum_or_zero(when(~is_capped, col("weight").cast("decimal(28, 12)"))),
        ).first()
        if n_capped <= prev_n_capped:
            break
        prev_n_capped = n_capped
        level = (
            (settings.share * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
    target = when(col("weight") > 0, least(col("weight") * level, capacity)).otherwise(
        0.0
    )
    return sources.select("origin", "source_size", target.alias("target"))
