"""Reverse BM25 search: index the queries (items) and stream the documents against the index.

The items' terms form a small inverted index that is broadcast to every task. The first scan computes
each indexed term's document frequency. The second scores each document against the index and
updates a top-k heap per item, and the per-task heaps are then merged. Document texts and postings
are never shuffled or stored, so frequent terms cause no hot keys. The cost of a document is
proportional to the postings it matches; items that share no term with it add no work.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, explode, expr, struct

from panelrank.llm.batches import broadcast, offsets_of, split_batches, ranges
from panelrank.llm.corpus import (
    DOC_ID,
    TEXT,
    repartition_small_input,
    store,
    sanitized_text,
)
from panelrank.llm.heaps import ItemHeaps
from panelrank.llm.terms import ABSENT, KeyTable, term_hashes, with_terms
from panelrank.operators.groups import top_n_per_group, with_prefix_sum

# Target number of postings a task visits per batch.
_VISITS_PER_BATCH = 1 << 18
# Up to this many cells per visited posting, a dense row-by-item matrix is faster than sorting.
_CELLS_PER_VISIT = 8


@dataclass(frozen=True)
class SearchSettings:
    """BM25 parameters (``k1`` in tenths, ``b`` in percent) and the broadcast index size limit.

    An index holds up to ``index_postings`` (item, term) pairs and may exceed that by one item. Each
    slot in an item's heap also counts as a pair. The default fits about 80,000 items of 40 terms in
    under 150 MB. Larger item sets are searched in multiple blocks.
    """

    k1_tenths: int = 8
    b_percent: int = 75
    index_postings: int = 4_000_000


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the top ``k`` documents per item: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    ``items`` must have ``item_id`` and ``text``; extra columns in either DataFrame are ignored. BM25
    scores are integers scaled by a billion, so scores and ties are reproducible across machines.
    Each term is weighted by its frequency in the item. Only positive scores are returned, and ties
    are broken by ascending document id, nulls last.

    Texts are never truncated. Null or empty texts have no terms and are excluded from both corpus
    statistics and results. Every row of ``docs`` counts as a document, including duplicates.
    Distinct texts that share an item id, including the null id, are combined into one item. If
    either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError(f"at least one document must be asked for, not {k}")
    item_keys, postings = _build_postings(items, k)
    block = expr(f"item DIV {settings.index_postings}")
    block_ids = [row[0] for row in item_keys.select(block).distinct().collect()] or [0]
    texts = repartition_small_input(
        docs.select(F.col(DOC_ID).cast("long"), sanitized_text())
    )

    def search_block(block_id: int) -> DataFrame:
        index = ItemIndex.of(postings.filter(block == block_id).toArrow())
        candidates = _top_k_per_partition(
            texts, _Scorer.over(texts, index, settings), k
        )
        return store(
            top_n_per_group(
                candidates, ["item"], [desc("score"), asc_nulls_last(DOC_ID)], k, "n"
            )
        )

    results = reduce(DataFrame.union, map(search_block, block_ids)).join(
        item_keys, "item"
    )
    return results.selectExpr("item_id", "int(n + 1) AS rank", DOC_ID, "score")


class TermCounts(NamedTuple):
    """Sparse frequencies of each indexed ``term`` per ``row`` of a batch, plus document lengths."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


class ItemIndex(NamedTuple):
    """Inverted index from term to ``holders`` (indices into ``items``) and term frequencies."""

    terms: KeyTable
    offsets: np.ndarray
    holders: np.ndarray
    repeats: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, postings: pa.Table) -> "ItemIndex":
        """Build the index from a table of ``item``, ``term`` and ``repeats``."""
        hashes = postings["term"].to_numpy().view(np.uint64)
        terms, sizes = np.unique(hashes, return_counts=True)
        items, item_indices = np.unique(
            postings["item"].to_numpy(), return_inverse=True
        )
        by_term = np.argsort(hashes)
        columns = (
            col[by_term].astype(np.int32)
            for col in (item_indices, postings["repeats"].to_numpy())
        )
        return cls(KeyTable.of(terms), offsets_of(sizes), *columns, items)

    def counts_in(self, texts: pa.Array) -> TermCounts:
        """Count the occurrences of each indexed term in each text."""
        hashes, lengths = term_hashes(texts)
        terms = self.terms.places(hashes)
        rows = np.repeat(np.arange(len(texts)), lengths)
        pairs, counts = np.unique(
            (rows << 32 | terms)[terms != ABSENT], return_counts=True
        )
        return TermCounts(pairs >> 32, pairs & 0xFFFFFFFF, counts, lengths)


@dataclass(frozen=True)
class _Scorer:
    """BM25 scorer that holds an item index, its IDF weights and corpus statistics."""

    index: ItemIndex
    weights: np.ndarray
    n_documents: int
    n_terms: int
    settings: SearchSettings

    @classmethod
    def over(
        cls, texts: DataFrame, index: ItemIndex, settings: SearchSettings
    ) -> "_Scorer":
        index_bc = broadcast(texts.sparkSession, index)
        size = index.terms.size

        def compute_partition_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Yield document frequencies, then the non-empty document and total term counts."""
            totals = np.zeros(size + 2, np.int64)
            for batch in split_batches(batches):
                counts = index_bc.value.counts_in(batch[TEXT])
                np.add.at(totals, counts.term, 1)
                totals[size:] += np.count_nonzero(counts.lengths), counts.lengths.sum()
            nonzero = np.flatnonzero(totals)
            yield pa.record_batch([nonzero, totals[nonzero]], ["place", "n"])

        partition_stats = texts.select(TEXT).mapInArrow(
            compute_partition_stats, "place long, n long"
        )
        corpus_stats = (
            partition_stats.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        )
        index_bc.destroy()
        totals = np.zeros(size + 2, np.int64)
        totals[corpus_stats["place"].to_numpy()] = corpus_stats["n"].to_numpy()
        *doc_freqs, n_documents, n_terms = totals.tolist()
        idf = [math.log((2 * n_documents + 2) / (2 * n + 1)) for n in doc_freqs]
        weights = np.floor(1000 * np.array(idf)).astype(np.int64)
        return cls(index, weights, n_documents, n_terms, settings)

    def hits(
        self, texts: pa.Array, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (rows, items, scores) that meet the per-item score ``thresholds``."""
        index = self.index
        counts = self.index.counts_in(texts)
        term_scores = self.weights[counts.term] * self._saturated(counts)
        starts = index.offsets[counts.term]
        n_postings = index.offsets[counts.term + 1] - starts

        row_offsets = np.searchsorted(counts.row, np.arange(len(texts) + 1))
        postings_before = offsets_of(n_postings)[row_offsets[:-1]]
        batch_starts = np.flatnonzero(
            np.diff(postings_before // _VISITS_PER_BATCH, prepend=-1)
        ).tolist()
        for start, stop in pairwise([*batch_starts, len(texts)]):
            span = slice(row_offsets[start], row_offsets[stop])
            postings = ranges(starts[span], n_postings[span])
            cells = np.repeat(
                (counts.row[span] - start) * len(thresholds), n_postings[span]
            )
            cells += index.holders[postings]
            partial_scores = (
                np.repeat(term_scores[span], n_postings[span]) * index.repeats[postings]
            )
            rows, items, scores = _sums_meeting_thresholds(
                thresholds, stop - start, cells, partial_scores
            )
            yield rows + start, items, scores

    def _saturated(self, counts: TermCounts) -> np.ndarray:
        """Compute ``tf / (tf + k1 * (1 - b + b * length / mean length))``, scaled by a million."""
        k1 = self.settings.k1_tenths
        b = self.settings.b_percent
        n_terms = self.n_terms or 1
        # Use Python integers because length times document count can overflow 64 bits.
        relative_lengths = [
            b * n * self.n_documents // n_terms for n in counts.lengths.tolist()
        ]
        length_norms = k1 * (100 - b + np.array(relative_lengths, np.int64))
        return 10**9 * counts.count // (1000 * counts.count + length_norms[counts.row])


def _sums_meeting_thresholds(
    thresholds: np.ndarray, n_rows: int, cells: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum ``values`` by cell and return the (rows, columns, sums) that meet the column threshold."""
    if n_rows * len(thresholds) <= _CELLS_PER_VISIT * len(cells):
        sums = np.zeros((n_rows, len(thresholds)), np.int64)
        np.add.at(sums.ravel(), cells, values)
        rows, columns = np.nonzero(sums >= thresholds)
        return rows, columns, sums[rows, columns]
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    sums = np.zeros(len(unique_cells), np.int64)
    np.add.at(sums, inverse, values)
    rows, columns = np.divmod(unique_cells, len(thresholds))
    meets_threshold = sums >= thresholds[columns]
    return rows[meets_threshold], columns[meets_threshold], sums[meets_threshold]


def _top_k_per_partition(texts: DataFrame, scorer: _Scorer, k: int) -> DataFrame:
    scorer_bc = broadcast(texts.sparkSession, scorer)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_keys = scorer_bc.value.index.items
        heaps = ItemHeaps(len(item_keys), k)
        for batch in split_batches(batches):
            for rows, items, scores in scorer_bc.value.hits(batch[TEXT], heaps.floors):
                heaps.offer(items, batch[DOC_ID].take(rows), scores)
        items, doc_ids, scores = heaps.contents()
        yield pa.record_batch(
            [item_keys[items], doc_ids, scores], ["item", DOC_ID, "score"]
        )

    return texts.mapInArrow(search_partition, f"item long, {DOC_ID} long, score long")


def _build_postings(items: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the ``item_id`` to ``item`` key mapping and the (item, term, repeats) postings.

    The key is a prefix sum of postings and heap slots, so it can split items into task-sized blocks.
    """
    postings = store(
        with_terms(items.select("item_id", TEXT).distinct())
        .select(struct("item_id").alias("id"), explode("terms").alias("term"))
        .groupBy("id", "term")
        .agg(F.count("*").alias("repeats"))
    )
    sizes = postings.groupBy("id").agg((F.count("*") + k).alias("size"))
    item_keys = with_prefix_sum(sizes, [], ["id"], "size", "item")
    keyed_postings = postings.join(item_keys, "id").select("item", "term", "repeats")
    return item_keys.select("id.item_id", "item"), keyed_postings
