"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Text is tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. A *window* is a word n-gram of a benchmark item, or the whole item if it has fewer than
n words. All windows are compiled into an automaton that is distributed to each executor once and
memory-mapped, so a single scan of the documents finds every match. No text is shuffled or stored.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from panelrank.llm.batches import (
    Columns,
    annotate,
    list_lengths,
    to_list_array,
    offsets_of,
    find_true_runs,
)
from panelrank.llm.corpus import TEXT
from panelrank.llm.terms import term_bounds, term_hashes, with_terms
from panelrank.llm.window_automaton import WindowAutomaton
from panelrank.operators.groups import with_sliced_prefix_sums
from panelrank.storage import distribute_file

WINDOW_WORDS = 10
AUTOMATON_WORDS = 5_000_000

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<long>, hit_spans {_SPANS_TYPE}"
)
_MAX_WINDOW_WORDS = 1000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``; ``n_hit``, the number of words covered by a matched window; the sorted
    distinct ``item_ids`` of those windows; ``hit_spans``, the runs of matched words as code point
    offsets ``[start, stop)`` into the original text; and ``contaminated``. Texts are never
    truncated, and duplicate rows are processed independently. Null text has zero words. An item
    with a null id still matches but is omitted from ``item_ids``. A question and its answer may be
    one text or two rows sharing an id. An empty benchmark flags no documents, and empty ``docs``
    produces an empty result.

    The automaton is compiled on the driver from at most ``automaton_words`` words plus one item:
    by default about 30 MB of text, which needs about 1 GB of memory. A larger benchmark is split
    into shards with one automaton each, all applied in the same scan of the documents.
    """
    if not 1 <= window_words <= _MAX_WINDOW_WORDS:
        raise ValueError(
            f"a window has from 1 to {_MAX_WINDOW_WORDS} words, not {window_words}"
        )
    files = [
        distribute_file(
            docs.sparkSession,
            "automaton",
            _compile_automaton(shard, window_words).to_bytes(),
        )
        for shard in _shard_benchmark(benchmark, automaton_words)
    ]
    annotated = annotate(
        docs, partial(_compute_contamination, files), _CONTAMINATION_SCHEMA
    )
    return annotated.withColumn("contaminated", col("n_hit") > 0)


def _shard_benchmark(benchmark: DataFrame, max_words: int) -> Iterator[pa.Table]:
    hashed = with_terms(benchmark.select("item_id", TEXT)).selectExpr(
        "bigint(item_id) AS item_id", "terms", "spark_partition_id() AS slice"
    )
    items = with_sliced_prefix_sums(
        hashed, [], ["slice"], {"words_before": size("terms")}
    )
    shard_col = expr(f"words_before DIV {max_words}")
    for (shard_id,) in items.select(shard_col).distinct().collect():
        yield items.filter(shard_col == shard_id).toArrow()


def _compile_automaton(items: pa.Table, window_words: int) -> WindowAutomaton:
    terms = items["terms"].combine_chunks()
    ids = items["item_id"]
    item_ids = np.ma.masked_array(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy())
    hashes = terms.flatten().to_numpy().view(np.uint64)
    return WindowAutomaton.compile(hashes, list_lengths(terms), item_ids, window_words)


def _compute_contamination(files: Sequence[str], piece: pa.RecordBatch) -> Columns:
    hashes, n_words = term_hashes(piece[TEXT])
    row_offsets = offsets_of(n_words)
    coverage_deltas = np.zeros(len(hashes) + 1, np.int64)
    row_item_pairs = [np.empty((2, 0), np.int64)]
    for filename in files:
        automaton = WindowAutomaton.open(SparkFiles.get(filename))
        matches = automaton.scan(hashes, n_words)
        np.add.at(coverage_deltas, matches.stops - matches.sizes, 1)
        np.add.at(coverage_deltas, matches.stops, -1)
        rows = np.searchsorted(row_offsets, matches.stops) - 1
        rows, windows = np.divmod(np.unique(rows << 32 | matches.windows), 1 << 32)
        item_ids, counts = automaton.owners_of(windows)
        row_item_pairs.append([np.repeat(rows, counts), item_ids])

    is_hit = np.cumsum(coverage_deltas[:-1]) > 0
    n_hit = np.diff(offsets_of(is_hit)[row_offsets])
    spans = [[] for _ in n_words]
    for row in np.flatnonzero(n_hit).tolist():
        word_starts, word_stops = term_bounds(piece[TEXT][row].as_buffer().to_pybytes())
        run_starts, run_stops = find_true_runs(
            is_hit[row_offsets[row] : row_offsets[row + 1]]
        )
        spans[row] = list(
            zip(word_starts[run_starts].tolist(), word_stops[run_stops - 1].tolist())
        )
    rows, item_ids = np.unique(np.hstack(row_item_pairs), axis=1)
    return (
        n_words,
        n_hit,
        to_list_array(item_ids, np.searchsorted(rows, range(len(row_offsets)))),
        spans,
    )
