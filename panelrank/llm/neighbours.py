"""Approximate maximum inner product search using an LSH forest.

Each tree hashes every vector to a long key of random-hyperplane bits and is stored as a sorted
array of those keys (Bawa, Condie and Ganesan, "LSH Forest", 2005). The arrays are partitioned into
*ranges* of bounded size, and a query is routed only to the ranges that its prefixes cover:

1. *Descend* each tree to the query's range and count the rows matching each of its prefixes.
2. *Ascend* all trees together to the longest prefix that yields enough candidates. The required
   count depends on the data and is calibrated against brute force on a sample of the queries.
3. Probe the ranges under those prefixes and score the candidates exactly.

For clustered vectors, a query probes about one range per tree regardless of the row count.
Uniformly distributed high-dimensional vectors need short prefixes, as they do in any index.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    percentile,
    posexplode,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrank.llm.batches import broadcast, to_list_array, offsets_of
from panelrank.llm.corpus import repartition_small_input, store
from panelrank.llm.forest import (
    HASH_BITS,
    KEY_BITS,
    Hyperplanes,
    Vectors,
    top_k_matches,
    count_prefix_matches,
    to_matrix,
)
from panelrank.operators.groups import (
    broadcast_or_materialize,
    number_rows,
    top_n_per_group,
)
from panelrank.session import create_local_dataframe
from panelrank.sizes import get_shuffle_partitions

log = logging.getLogger(__name__)

# Tasks hold 16 bytes per range per tree. Past this limit, ranges grow in size instead of number.
_MAX_RANGES = 1 << 18
# Rows sampled per range to estimate the range boundaries.
_SAMPLE_PER_RANGE = 32
_RANGE_KEY = ["tree", "range"]
_MATCH_COLUMNS = ["query_id", "vec_id", "score"]
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """Configuration for the LSH forest index.

    A task holds about ``range_rows`` vectors and ``block_queries`` queries. Each tree requires one
    shuffle of the vectors, and ``trees_at_once`` shuffles are on disk at a time. The candidate
    count per query is the minimum that reaches ``target_recall`` on ``sample_queries`` queries.
    """

    trees: int = 12
    range_rows: int = 8192
    block_queries: int = 8192
    trees_at_once: int = 3
    target_recall: float = 0.96
    sample_queries: int = 256
    seed: int = 42


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` matches for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product in double precision. Ranks
    start at 1, ties go to the smaller id, and no query matches its own id. With fewer than ``k``
    other rows, all are returned; empty input returns no rows.

    Null ids are excluded, as are vectors that are null, zero or have a null or non-finite
    component. If an id has several vectors, the minimum is used. Only vectors of the same dimension
    can match. Among identical vectors, only the ``k + 1`` with the smallest ids are indexed, since
    the rest can never appear in a result.
    """
    if k < 1:
        raise ValueError(f"at least one neighbour must be asked for, not {k}")
    vectors, queries, dim_col = (
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        size("embedding").alias("length"),
    )
    norm = expr("sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))")
    max_norms = (
        vectors.groupBy(dim_col)
        .agg(F.max(norm))
        .join(queries.select(dim_col).distinct(), "length")
    )

    matches = create_local_dataframe(
        vectors.sparkSession, [], f"{_MATCH_SCHEMA}, place long"
    )
    for dim, max_norm in max_norms.collect():
        planes = Hyperplanes(settings.trees, dim, settings.seed)
        rows, query_rows = (
            _deduplicate_by_id(df).where(dim_col == dim) for df in (vectors, queries)
        )
        rows = top_n_per_group(rows, ["embedding"], ["vec_id"], k + 1, "copy").drop(
            "copy"
        )
        indexed = store(_with_keys(rows, planes, max_norm))
        query_rows = store(_with_keys(query_rows, planes, 0))
        if not query_rows.isEmpty():
            matches = matches.union(_Forest(indexed, settings).search(query_rows, k))
    return matches.selectExpr("query_id", "int(place + 1) AS rank", "vec_id", "score")


class _Forest:
    """An LSH forest index: vectors with their hash ``keys``, and each tree's range boundaries."""

    def __init__(self, indexed: DataFrame, settings: ForestSettings) -> None:
        self._indexed, self._settings = indexed, settings
        range_rows = max(settings.range_rows, math.ceil(indexed.count() / _MAX_RANGES))
        stride = math.ceil(range_rows / _SAMPLE_PER_RANGE)
        sample = indexed.where(xxhash64("vec_id") % stride == 0)
        keys = sample.select(posexplode("keys").alias("tree", "key"))
        boundaries = number_rows(keys, ["tree"], ["key"], "place").where(
            f"place > 0 AND place % {math.ceil(range_rows / stride)} = 0"
        )
        self._borders = broadcast(
            indexed.sparkSession, self._by_tree(boundaries, "place", "key")
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches for queries with ``keys``, ranked by 0-based ``place``."""
        prefix_counts = self._descend(queries)
        # The lower bound ensures that at least one tree yields k rows besides the query itself.
        min_candidates = max(
            self._enough_candidates(queries, prefix_counts, k),
            self._settings.trees * (k + 1),
        )
        log.info("gathering %d candidates per query, over all trees", min_candidates)
        prefix_length = (
            f"greatest(size(filter(gathered, n -> n >= {min_candidates})) - 1, 0)"
        )
        suffix_mask = expr(f"shiftright({2**KEY_BITS - 1}L, {prefix_length})")
        masked_queries = queries.join(prefix_counts, "vec_id").withColumn(
            "ignored", suffix_mask
        )
        return self._score(self._visits(masked_queries.drop("gathered")), k)

    def _descend(self, queries: DataFrame) -> DataFrame:
        """Count matching rows per query and prefix length, summed over trees as ``gathered``."""
        rows = store(self._placed(self._indexed).drop("embedding", "vec_id"))
        range_sizes = self._by_tree(rows.groupBy(*_RANGE_KEY).count(), "range", "count")
        boundaries = self._borders
        offsets = broadcast(rows.sparkSession, list(map(offsets_of, range_sizes)))

        def count_candidates(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            tree, range_id = (index_rows[name][0].as_py() for name in _RANGE_KEY)
            keys = index_rows["key"].to_numpy(), query_rows["key"].to_numpy()
            counts = count_prefix_matches(
                *keys, range_id, boundaries.value[tree], offsets.value[tree]
            )
            return pa.table(
                {"vec_id": query_rows["vec_id"], "counts": _matrix_to_lists(counts)}
            )

        visits = self._placed(queries.drop("embedding"))
        schema = "vec_id long, counts array<long>"
        tree_counts = _meet(
            rows, visits, self._blocks(visits), count_candidates, schema
        )
        sum_expr = f"""aggregate(collect_list(counts), array_repeat(0L, {HASH_BITS + 1}),
            (sums, own) -> zip_with(sums, own, (a, b) -> a + b)) AS gathered"""
        return store(tree_counts.groupBy("vec_id").agg(expr(sum_expr)))

    def _enough_candidates(
        self, queries: DataFrame, prefix_counts: DataFrame, k: int
    ) -> int:
        """Estimate the candidate count needed to reach the target recall on a query sample.

        A true neighbour is retrieved if every prefix longer than the one it shares with the query
        yields too few candidates.
        """
        sample = (
            queries.orderBy(xxhash64("vec_id"))
            .limit(self._settings.sample_queries)
            .toArrow()
        )
        broadcast_sample = broadcast(
            queries.sparkSession, (Vectors.of(sample), to_matrix(sample["keys"]))
        )

        def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_vectors, query_keys = broadcast_sample.value
            for batch in filter(len, batches):
                vectors = Vectors.of(batch)
                keys = to_matrix(batch["keys"])
                for query_idx, row_idx, scores in top_k_matches(
                    query_vectors, vectors, k
                ):
                    differing_bits = (query_keys[query_idx] ^ keys[row_idx]).min(
                        axis=1
                    ) >> KEY_BITS - HASH_BITS
                    prefix_lengths = HASH_BITS - np.frexp(differing_bits)[1]
                    columns = [
                        query_vectors.ids[query_idx],
                        vectors.ids[row_idx],
                        scores,
                        prefix_lengths,
                    ]
                    yield pa.record_batch(columns, [*_MATCH_COLUMNS, "shared"])

        matches = repartition_small_input(self._indexed).mapInArrow(
            brute_force, f"{_MATCH_SCHEMA}, shared int"
        )
        exact = _nearest(matches, k).selectExpr("query_id AS vec_id", "shared")
        required_count = expr("coalesce(get(gathered, shared + 1), 0) + 1")
        target_count = percentile(required_count, self._settings.target_recall)
        return math.ceil(
            prefix_counts.join(F.broadcast(exact), "vec_id")
            .agg(target_count)
            .first()[0]
            or 0
        )

    def _visits(self, queries: DataFrame) -> DataFrame:
        """Return one row per query, tree and probed range, with key bounds ``low`` and ``high``."""
        key_bounds = {"low": "key & ~ignored", "high": "key | ignored"}
        key_bounds = {
            name: expr(f"transform(keys, key -> {bound})")
            for name, bound in key_bounds.items()
        }
        range_bounds = {
            "first": self._ranges_of("low"),
            "last": self._ranges_of("high"),
        }
        tree_bounds = posexplode(arrays_zip(*key_bounds, *range_bounds)).alias(
            "tree", "own"
        )
        return (
            store(queries.withColumns(key_bounds).withColumns(range_bounds))
            .select("vec_id", "embedding", tree_bounds)
            .withColumn("range", explode(sequence("own.first", "own.last")))
            .select(*_RANGE_KEY, "vec_id", "embedding", "own.low", "own.high")
        )

    def _score(self, visits: DataFrame, k: int) -> DataFrame:
        def score_candidates(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            vectors = Vectors.of(index_rows)
            queries = Vectors.of(query_rows)
            keys = index_rows["key"].to_numpy()
            starts = np.searchsorted(keys, query_rows["low"].to_numpy(), "left")
            stops = np.searchsorted(keys, query_rows["high"].to_numpy(), "right")
            order = np.lexsort((stops, starts))
            group_starts = (
                np.flatnonzero(np.diff(starts[order]) | np.diff(stops[order])) + 1
            )
            results = [(vectors.ids[:0], vectors.ids[:0], np.empty(0))]
            for group in np.split(order, group_starts):
                group_queries = queries.at(group)
                candidates = vectors.at(slice(starts[group[0]], stops[group[0]]))
                for query_idx, row_idx, scores in (
                    top_k_matches(group_queries, candidates, k)
                    if len(candidates.ids)
                    else ()
                ):
                    results.append(
                        (group_queries.ids[query_idx], candidates.ids[row_idx], scores)
                    )
            return pa.table(list(map(np.concatenate, zip(*results))), _MATCH_COLUMNS)

        rows = self._placed(self._indexed)
        blocks = self._blocks(visits)
        top_matches = create_local_dataframe(visits.sparkSession, [], _MATCH_SCHEMA)
        for trees in batched(range(self._settings.trees), self._settings.trees_at_once):
            inputs = [df.where(col("tree").isin(*trees)) for df in (rows, visits)]
            matches = _meet(*inputs, blocks, score_candidates, _MATCH_SCHEMA).union(
                top_matches.select(_MATCH_COLUMNS)
            )
            top_matches = store(_nearest(matches.distinct(), k))
        return top_matches

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Explode to one row per vector and tree, with its ``key`` and ``range`` in that tree."""
        key_ranges = arrays_zip(col("keys").alias("key"), col("ranges").alias("range"))
        return (
            rows.withColumn("ranges", self._ranges_of("keys"))
            .select("*", posexplode(key_ranges).alias("tree", "own"))
            .select("*", "own.*")
            .drop("keys", "ranges", "own")
        )

    def _ranges_of(self, keys_col: str) -> Column:
        boundaries = self._borders

        @arrow_udf("array<long>")
        def find_ranges(keys: pa.Array) -> pa.Array:
            by_tree = zip(boundaries.value, to_matrix(keys).T)
            return _matrix_to_lists(
                np.column_stack(
                    [
                        np.searchsorted(*bounds_and_keys, "right")
                        for bounds_and_keys in by_tree
                    ]
                )
            )

        return find_ranges.asNondeterministic()(keys_col)

    def _blocks(self, visits: DataFrame) -> DataFrame:
        """Return the number of query ``blocks`` needed for each probed range."""
        block_count = ceil(count("*") / self._settings.block_queries).alias("blocks")
        return broadcast_or_materialize(visits.groupBy(*_RANGE_KEY).agg(block_count))

    def _by_tree(self, summary: DataFrame, order: str, value: str) -> list[np.ndarray]:
        table = summary.toArrow().sort_by(order)
        trees = table["tree"].to_numpy()
        values = table[value].to_numpy()
        return [values[trees == tree] for tree in range(self._settings.trees)]


def _meet(
    rows: DataFrame,
    visits: DataFrame,
    blocks: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each range's rows, sorted by key, with each of its query blocks and apply ``work``.

    A range is replicated only if its queries exceed one block. Ranges with no queries are dropped
    before repartitioning.
    """
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def process_cogroup(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return (
            work(index_rows.sort_by("key"), query_rows)
            if len(index_rows) and len(query_rows)
            else empty_result
        )

    index_groups, query_groups = (
        df.join(blocks, _RANGE_KEY)
        .withColumn("block", expr(block_expr))
        .drop("blocks")
        .repartition(get_shuffle_partitions(df), *_RANGE_KEY, "block")
        .groupBy(*_RANGE_KEY, "block")
        for df, block_expr in (
            (rows, "explode(sequence(0L, blocks - 1))"),
            (visits, "pmod(xxhash64(vec_id), blocks)"),
        )
    )
    return index_groups.cogroup(query_groups).applyInArrow(process_cogroup, schema)


def _nearest(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "place")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .where("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .where("forall(embedding, x -> abs(x) < double('inf'))")
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _with_keys(
    vectors: DataFrame, planes: Hyperplanes, target_norm: float
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_keys(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
        return _matrix_to_lists(
            planes.keys_of(ids.to_numpy(), to_matrix(embeddings), target_norm)
        )

    return vectors.withColumn("keys", compute_keys("vec_id", "embedding"))


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
