"""Near-duplicate document detection using an inverted index on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes are indexed by (coordinate, value). Two nodes with enough collisions must share one of
   their rarest postings, so only that prefix is kept (prefix filtering). Most nodes have no
   candidate match and are dropped here.
3. Each posting list is assigned to the *candidate group* of its centre, the member with the most
   collisions. This merges the many lists shared by a set of duplicates.
4. Tasks count collisions within a candidate group, verify pairs on their full shingle sets, and
   emit one edge per node rather than all pairs. A large group is split into blocks, with its
   centre replicated to each. Only members that remain unconnected to the centre, and share enough
   shingles to have a possible match, are then compared across blocks.
5. The connected components of the edges are the near-duplicate groups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from panelrank.llm.batches import Columns, annotate, to_list_array, offsets_of
from panelrank.llm.components import connected_components
from panelrank.llm.corpus import (
    DOC_ID,
    TEXT,
    document_key,
    join_documents,
    join_summary,
    store,
    sanitized_text,
)
from panelrank.llm.minhash import (
    MinHashSettings,
    cluster_sets,
    build_shingle_sets,
    compute_signatures,
)
from panelrank.sizes import get_shuffle_partitions

# Per-document task overhead for the signature and posting lists, measured in shingles.
_DOCUMENT_WEIGHT = 500
_TILE_COLUMNS = ["centre", "blocks", "tile", "node", "weight"]


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle uses
    all its words as a single shingle. A null or wordless text has no shingles and matches nothing.
    ``component_id`` is null only if every id in the group is null. Duplicate rows are preserved and
    get the same result. Texts are never truncated. Other columns are dropped, and empty input
    returns no rows.
    """
    return _assign_groups(docs, settings).select(
        DOC_ID,
        "n_shingles",
        "component_id",
        equal_null(DOC_ID, "component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row with the minimum id per :func:`find_near_duplicate_groups` group."""
    representatives = _assign_groups(docs, settings).filter("doc = first_doc")
    representatives = store(representatives.groupBy("doc").count())
    unique_docs = join_documents(
        docs, representatives.filter("count = 1").select("doc"), "semi"
    )
    duplicate_keys = representatives.filter("count > 1").select("doc")
    if duplicate_keys.count() == 0:
        return unique_docs
    return unique_docs.union(
        join_documents(docs, duplicate_keys, "semi").dropDuplicates([DOC_ID, TEXT])
    )


def _assign_groups(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    docs = docs.select(DOC_ID, TEXT)
    sketches = _compute_sketches(docs, settings)
    nodes = store(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc").alias("doc"), first("postings").alias("postings"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = _find_candidate_groups(nodes, settings)
    candidate_nodes = nodes.select("doc", "node").join(members, "node", "semi")
    texts = join_documents(docs, candidate_nodes, "inner").select(
        "node", sanitized_text()
    )
    roots = _find_components(members, store(texts.dropDuplicates(["node"])), settings)

    nodes_with_roots = nodes.select("digest", "node").join(roots, "node", "left")
    assignments = store(
        sketches.join(nodes_with_roots, "digest", "left").selectExpr(
            DOC_ID,
            "doc",
            "n_shingles",
            "(coalesce(root, node) AS root, IF(n_shingles > 0, NULL, doc) AS alone) AS group",
        )
    )
    representatives = assignments.groupBy("group").agg(
        F.min(DOC_ID).alias("component_id"), F.min("doc").alias("first_doc")
    )
    return join_summary(assignments, representatives, "group")


def _compute_sketches(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each row's shingle count, shingle set ``digest`` and MinHash ``postings``."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch[TEXT], settings.shingle_words)
        offsets = np.arange(len(shingle_sets) + 1) * settings.coordinates
        postings = to_list_array(
            compute_signatures(shingle_sets, settings).ravel(), offsets
        )
        return (
            list(map(len, shingle_sets)),
            list(map(xxh3_128_digest, shingle_sets)),
            postings,
        )

    sketches = annotate(
        docs, sketch_batch, "n_shingles long, digest binary, postings array<long>"
    )
    return store(sketches.withColumn("doc", document_key()).drop(TEXT))


def _find_candidate_groups(nodes: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``centre``, ``node`` and ``weight``. Nodes with enough collisions share a centre."""
    weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    postings = nodes.select("node", weight, explode("postings").alias("posting"))
    shared_postings = postings.groupBy("posting").count().filter("count > 1")

    # Postings unique to a node are its rarest, so they implicitly occupy the start of its prefix.
    prefix_length = size("lists") - settings.min_matches + 1
    prefixes = store(
        join_summary(postings, shared_postings.hint("shuffle_hash"), "posting")
        .groupBy("node", "weight")
        .agg(
            sort_array(collect_list(struct("count", "posting"))).alias("lists"),
            F.sum("count").alias("collisions"),
        )
        .filter(prefix_length > 0)
        .withColumn("posting", explode(F.slice("lists.posting", lit(1), prefix_length)))
        .drop("lists")
    )
    centres = (
        prefixes.groupBy("posting")
        .agg(
            expr("max_by(node, (collisions, node)) AS centre"),
            expr("count(*) AS listed"),
        )
        .filter("listed > 1")
    )
    members = join_summary(prefixes, centres, "posting").select(
        "centre", "node", "weight"
    )
    return store(members.distinct())


def _find_components(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the component ``root`` of every ``node`` connected to a node with a smaller id."""

    def block_count(weight: Column) -> Column:
        return coalesce(ceil(F.sum(weight) / settings.block_shingles), lit(0))

    def block_id(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    block_counts = members.groupBy("centre").agg(
        block_count(col("weight")).alias("blocks")
    )
    large_groups = store(block_counts.filter("blocks > 1"))
    members = members.join(large_groups, "centre", "left").fillna({"blocks": 1})
    all_blocks = sequence(lit(0), col("blocks") - 1)
    tile_ids = when(col("in_core"), all_blocks).otherwise(array(block_id("blocks")))
    tile_members = members.withColumn("in_core", expr("node = centre"))
    local_edges = store(_links(tile_members, tile_ids, texts, settings))

    # A group's core is the members connected to its centre. The rest need cross-block comparison.
    split_members = local_edges.filter(
        "blocks > 1 AND (node != centre OR tile = 0)"
    ).drop("tile", "root")
    unresolved_groups = split_members.filter("NOT in_core").select("centre")
    if unresolved_groups.count() == 0:
        return connected_components(local_edges.select("node", "root"))
    split_members = _prune_candidates(
        split_members.join(store(unresolved_groups.distinct()), "centre"),
        texts,
        settings,
    )
    block_counts = split_members.groupBy("centre").agg(
        block_count(expr("IF(in_core, NULL, weight)")).alias("stray_blocks"),
        block_count(expr("IF(in_core, weight, NULL)")).alias("core_blocks"),
    )
    core_block = col("stray_blocks") + block_id("core_blocks")
    tile_members = split_members.join(
        store(block_counts.filter("stray_blocks > 0")), "centre"
    ).withColumn(
        "block", when(col("in_core"), core_block).otherwise(block_id("stray_blocks"))
    )
    other_blocks = "array_remove(sequence(0, stray_blocks + IF(in_core, 0, core_blocks) - 1), block)"
    paired_blocks = f"IF(stray_blocks + core_blocks = 1, array(block), {other_blocks})"
    pair_id = (
        "least(block, other) * (stray_blocks + core_blocks) + greatest(block, other)"
    )
    cross_edges = _links(
        tile_members,
        expr(f"transform({paired_blocks}, other -> {pair_id})"),
        texts,
        settings,
    )
    return connected_components(local_edges.union(cross_edges).select("node", "root"))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep non-core members that could still have a match, and core members they could match.

    Shingles unique to one member enlarge every union but no intersection. Given a node's own unique
    shingles, ``slack`` bounds how many a matching node can have. Pages that fill one template with
    different content collide in many coordinates, but are pruned here without being compared.
    """

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch[TEXT], settings.shingle_words)
        return [
            to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                offsets_of(list(map(len, shingle_sets))),
            )
        ]

    unshared_counts = (
        annotate(
            texts.join(members, "node", "semi"), shingle_batch, "shingles array<long>"
        )
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    percent = settings.min_percent
    shared_count = f"(weight - {_DOCUMENT_WEIGHT} - unshared)"
    members_with_slack = store(
        members.join(unshared_counts, "node", "left")
        .fillna({"unshared": 0})
        .withColumn(
            "slack", expr(f"{shared_count} * {100 - percent} DIV {percent} - unshared")
        )
    )
    bounds = members_with_slack.groupBy("centre").agg(
        expr("min(unshared) AS fewest"),
        expr("max(IF(in_core, NULL, slack)) AS most_slack"),
    )
    can_match = "IF(in_core, unshared <= most_slack, fewest <= slack)"
    return members_with_slack.join(store(bounds), "centre").filter(can_match)


def _links(
    members: DataFrame, tiles: Column, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Shuffle members to their ``tiles`` and assign each a component ``root`` within the tile.

    The root is the smallest reachable node id, or the centre for a core that spans multiple blocks.
    Members connected to the core are marked ``in_core`` in the result.
    """

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("in_core", "descending"), ("node", "ascending")])
        shingle_sets = build_shingle_sets(
            tile[TEXT].combine_chunks(), settings.shingle_words
        )
        n_core = tile["in_core"].to_numpy().sum()
        labels = cluster_sets(shingle_sets, n_core, settings)
        nodes = tile["node"].to_numpy()
        min_nodes = np.full(len(nodes), nodes.max())
        np.minimum.at(min_nodes, labels, nodes)
        new_columns = {
            "root": min_nodes[labels],
            "in_core": (labels == labels[0]) & (n_core > 0),
        }
        return pa.table({name: tile[name] for name in _TILE_COLUMNS} | new_columns)

    schema = ", ".join(
        [*(f"{name} long" for name in _TILE_COLUMNS), "root long", "in_core boolean"]
    )
    return (
        members.join(texts, "node")
        .withColumn("tile", explode(tiles))
        .select(*_TILE_COLUMNS, "in_core", TEXT)
        .repartition(get_shuffle_partitions(texts), "centre", "tile")
        .groupBy("centre", "tile")
        .applyInArrow(cluster_tile, schema)
        .withColumn("root", expr("IF(in_core AND blocks > 1, centre, root)"))
    )
