"""Executor-side operations on blocks of binned rows: bit packing, scoring and histogram building.

A slot's *level* is its zero-based value. The levels of several slots are packed into one small
integer, a *word*, so a row takes about one byte per feature and one histogram update covers all
slots in a word. Each bit of a level is also stored in a *bit plane*, eight rows per byte, which is
used to evaluate splits.

Tree nodes are numbered from 1, and node ``n`` has the children ``2 * n`` and ``2 * n + 1``.
"""

import gc
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import numpy as np
from pyspark import cloudpickle

# Ship this module with task closures so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per slot: word index, bit offset and bit width.
Layout = Sequence[tuple[int, int, int]]
# Per internal node: the slot to split on, and the highest level that goes to the left child.
Splits = Mapping[int, tuple[int, int]]
# The splits, and the value each leaf adds to a prediction.
Tree = tuple[Splits, Mapping[int, float]]
# The predicates that select a node's rows: (slot, level, is_above) for each split on its path.
Region = frozenset[tuple[int, int, bool]]
# One array per word.
Words = Sequence[np.ndarray]
# Row bitmaps: one per bit of each slot's level, least significant first, then an all-rows bitmap.
BitPlanes = np.ndarray
# Words, bit planes, residuals, optional labels, and the metric sums after each recent tree.
Block = tuple[Words, BitPlanes, np.ndarray, np.ndarray | None, list[list[float]]]

# At this width, a word's histograms for a whole tree level still fit in the CPU cache.
_WORD_BITS = 10
# Intermediate arrays for this many rows also fit in the CPU cache.
_CACHED_ROWS = 1 << 15
_PIECES_PER_BLOCK = 64
# GC threshold: well above a task's leftover objects, and well below the count for its libraries.
_LIBRARY_OBJECTS = 20_000


def build_layout(max_levels: Iterable[int]) -> Layout:
    """Assign each slot to the first word with enough free bits (first-fit packing)."""
    used_bits, layout = [], []
    for bits in map(int.bit_length, max_levels):
        word = next(
            (i for i, used in enumerate(used_bits) if used + bits <= _WORD_BITS),
            len(used_bits),
        )
        if word == len(used_bits):
            used_bits.append(0)
        layout.append((word, used_bits[word], bits))
        used_bits[word] += bits
    return layout


def bin_numbers(values: np.ndarray, edges: Sequence[float]) -> np.ndarray:
    """Return bin indices matching ``Bucketizer``: NaN follows the last bin, and -0.0 is below 0.0."""
    if 0.0 in edges:
        values = np.where(
            (values == 0) & np.signbit(values), np.nextafter(0, -1), values
        )
    return np.searchsorted([*edges, np.inf], values, side="right")


def packed(levels: Iterable[np.ndarray], n_rows: int, layout: Layout) -> bytes:
    """Bit-pack each slot's levels into words and return the raw bytes."""
    words = np.zeros((len(_word_bits(layout)), n_rows), _word_dtype(layout))
    for level, (word, shift, _) in zip(levels, layout, strict=True):
        words[word] |= level.astype(words.dtype) << shift
    return words.tobytes()


def assembled(
    pieces: Iterable[tuple[bytes, bytes]], layout: Layout, keep_labels: bool
) -> Iterator[Block]:
    """Build the initial blocks by combining smaller batches of :func:`packed` words and labels.

    Rows are permuted because adjacent rows share bins, and consecutive updates to one bin stall
    on each other.
    """
    n_words = len(_word_bits(layout))
    word_dtype = _word_dtype(layout)
    for block_pieces in batched(pieces, _PIECES_PER_BLOCK):
        label_arrays = [np.frombuffer(piece[1]) for piece in block_pieces]
        words = [
            np.frombuffer(piece[0], word_dtype).reshape(n_words, len(piece_labels))
            for piece, piece_labels in zip(block_pieces, label_arrays)
        ]
        order = np.random.default_rng(0).permutation(sum(map(len, label_arrays)))
        labels = np.concatenate(label_arrays).take(order)
        words = list(np.hstack(words).take(order, axis=1))
        yield words, _to_bit_planes(words, len(labels), layout), labels, (
            labels if keep_labels else None
        ), []


def records(block: Block) -> list:
    """Split a block into records for storage. Small records reach a worker faster than one large one."""
    return [*block[0], block[1:]]


def from_records(stored: Iterable, layout: Layout) -> Iterator[Block]:
    """Reassemble blocks from their consecutive :func:`records`."""
    for *words, rest in batched(stored, len(_word_bits(layout)) + 1):
        yield words, *rest


def with_trees(
    block: Block, layout: Layout, trees: Sequence[Tree], kept_sums: int
) -> Block:
    """Apply more trees to a block, appending their metric sums to the last ``kept_sums`` entries.

    Each entry holds the row count and the sum of squared residuals. If labels y are kept, it holds
    the row count and the sums of y, y*y, p, p*p and p*y instead, where p is the prediction.
    """
    words, planes, residuals, labels, sums = block
    residuals = residuals.copy()
    sums = sums[len(sums) - kept_sums :]
    constant_sums = (
        [len(residuals)]
        if labels is None
        else [len(residuals), labels.sum(), _dot(labels, labels)]
    )
    for tree in trees:
        paths, leaf_values = _traverse_tree(planes, len(residuals), layout, tree)
        moments = []
        for chunk in _chunk_slices(range(len(residuals))):
            chunk_residuals = residuals[chunk]
            chunk_residuals -= leaf_values.take(paths[chunk], mode="wrap")
            moments.append(
                [_dot(chunk_residuals, chunk_residuals)]
                if labels is None
                else _moments(labels[chunk], chunk_residuals)
            )
        sums.append(list(map(float, [*constant_sums, *np.sum(moments, axis=0)])))
    return words, planes, residuals, labels, sums


def histograms(
    blocks: Iterable[Block], layout: Layout, regions: Sequence[Region], unit: float
) -> np.ndarray:
    """Build residual histograms indexed by region, slot and level.

    The real part is the sum of residuals in whole ``unit``s, and the imaginary part is the row
    count. Regions may overlap. The root region (all rows), if present, must come first.
    """
    _spare_libraries_from_collection()
    layers = _group_disjoint_regions(regions)
    slot_hists = np.zeros((len(regions), len(layout), _n_levels(layout)), complex)
    for words, planes, residuals, *_ in blocks:
        for layer in layers:
            rows = region_indices = None
            if all(layer.values()):
                rows, region_indices = _members(planes, layout, list(layer.values()))
            # All indices are in bounds, and mode="wrap" is faster than mode="raise".
            quantized = (
                residuals if rows is None else residuals.take(rows, mode="wrap")
            ) / unit
            np.rint(quantized, out=quantized)
            for row_range in _overflow_safe_ranges(quantized, range(len(quantized))):
                word_hists = np.zeros(
                    (len(words), len(layer), 1 << max(_word_bits(layout))), np.int64
                )
                count_bits = len(row_range).bit_length()
                for chunk in _chunk_slices(row_range):
                    increments = (quantized[chunk].astype(np.int64) << count_bits) + 1
                    if rows is None:
                        indices = (word[chunk] for word in words)
                    else:
                        indices = _cells(
                            words,
                            rows[chunk],
                            region_indices[chunk],
                            word_hists.shape[1:],
                        )
                    for totals, index in zip(word_hists, indices):
                        np.add.at(totals.ravel(), index.astype(np.intp), increments)
                slot_hists[list(layer)] += _unpack_slot_histograms(
                    word_hists, layout, count_bits
                )
    return slot_hists


def _overflow_safe_ranges(quantized: np.ndarray, rows: range) -> Iterator[range]:
    """Split ``rows`` into ranges where any sum of ``quantized`` and its count fit in one int64.

    One integer addition is faster than one complex addition or two floating-point additions.
    """
    abs_sum = sum(np.abs(quantized[chunk]).sum() for chunk in _chunk_slices(rows))
    if len(rows) > 1 and abs_sum >= 2.0 ** (63 - len(rows).bit_length()):
        yield from _overflow_safe_ranges(quantized, rows[: len(rows) // 2])
        yield from _overflow_safe_ranges(quantized, rows[len(rows) // 2 :])
    elif rows:
        yield rows


def _chunk_slices(rows: range) -> Iterator[slice]:
    return (
        slice(start, min(start + _CACHED_ROWS, rows.stop))
        for start in rows[::_CACHED_ROWS]
    )


def _cells(
    words: Words, rows: np.ndarray, region_indices: np.ndarray, shape: tuple[int, int]
) -> Iterator[np.ndarray]:
    """For each word, yield the rows' indices into a flattened (region, word value) histogram."""
    offsets = region_indices.astype(np.min_scalar_type(shape[0] * shape[1])) * shape[1]
    return (offsets | word.take(rows, mode="wrap") for word in words)


def _unpack_slot_histograms(
    word_hists: np.ndarray, layout: Layout, count_bits: int
) -> np.ndarray:
    """Unpack word histograms, whose low bits count rows, to complex sums by region, slot and level."""
    n_regions = word_hists.shape[1]
    slot_hists = np.zeros((n_regions, len(layout), _n_levels(layout)), np.int64)
    for slot, (word, shift, bits) in enumerate(layout):
        totals = word_hists[word].reshape(n_regions, -1, 1 << bits, 1 << shift)
        slot_hists[:, slot, : 1 << bits] = np.einsum("rhlw->rl", totals)
    return (slot_hists >> count_bits) + 1j * (slot_hists & ((1 << count_bits) - 1))


def _spare_libraries_from_collection() -> None:
    """Freeze library objects so that the garbage collector skips them.

    Workers run GC after every task, and scanning the libraries takes longer than a short task.
    """
    if len(gc.get_objects()) > _LIBRARY_OBJECTS:
        gc.collect()
        gc.freeze()


def _group_disjoint_regions(regions: Sequence[Region]) -> list[dict[int, Region]]:
    """Group regions, keyed by index, so that any two in a group are on opposite sides of a split."""
    layers: list[dict[int, Region]] = []
    for index, region in enumerate(regions):
        negated = {(slot, level, not is_above) for slot, level, is_above in region}
        for layer in layers:
            if not any(map(negated.isdisjoint, layer.values())):
                layer[index] = region
                break
        else:
            layers.append({index: region})
    return layers


def _to_bit_planes(words: Words, n_rows: int, layout: Layout) -> BitPlanes:
    planes = [
        np.packbits(words[word] & (1 << bit) != 0)
        for word, shift, bits in layout
        for bit in range(shift, shift + bits)
    ]
    return np.array([*planes, np.packbits(np.ones(n_rows, bool))])


def _rows_above_level(
    planes: BitPlanes, layout: Layout, slot: int, level: int
) -> np.ndarray:
    """Return a bitmap of rows above ``level`` in a slot, comparing by the highest differing bit."""
    offset = sum(bits for *_, bits in layout[:slot])
    above_mask = np.zeros_like(planes[-1])
    for bit, plane in enumerate(planes[offset : offset + layout[slot][2]]):
        (np.bitwise_and if level >> bit & 1 else np.bitwise_or)(
            above_mask, plane, out=above_mask
        )
    return above_mask


def _decode_bit_planes(planes: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    """Decode bit planes, most significant first, into one integer per row."""
    values = np.zeros(n_rows, np.min_scalar_type((1 << len(planes)) - 1))
    for plane in planes:
        values += values
        values += np.unpackbits(plane, count=n_rows)
    return values


def _members(
    planes: BitPlanes, layout: Layout, layer: Sequence[Region]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in a group of disjoint regions, and each row's region index.

    Regions are evaluated as bitmap intersections, and the rows of all are extracted in one pass.
    """
    masks = {}
    for slot, level in {predicate[:2] for region in layer for predicate in region}:
        above_mask = _rows_above_level(planes, layout, slot, level)
        masks[slot, level, True], masks[slot, level, False] = (
            above_mask,
            above_mask ^ planes[-1],
        )
    region_masks = [reduce(np.bitwise_and, map(masks.get, region)) for region in layer]
    index_planes = [
        reduce(
            np.bitwise_or,
            (mask for index, mask in enumerate(region_masks) if index >> bit & 1),
        )
        for bit in reversed(range((len(layer) - 1).bit_length()))
    ]
    in_any_region = np.unpackbits(reduce(np.bitwise_or, region_masks)).view(bool)
    rows = np.flatnonzero(in_any_region)
    return rows, _decode_bit_planes(index_planes, len(in_any_region)).take(
        rows, mode="wrap"
    )


def _traverse_tree(
    planes: BitPlanes, n_rows: int, layout: Layout, tree: Tree
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's path through a tree, one bit per depth, and the leaf value of each path."""
    splits, leaf_values = tree
    depth = max(leaf_values).bit_length() - 1
    node_masks = {1: planes[-1]}
    path_planes = np.zeros((depth, planes.shape[1]), np.uint8)
    # Traverse in pre-order so that only a few bitmaps are in memory at a time.
    for node in sorted(splits, key=bin):
        node_mask = node_masks.pop(node)
        right_mask = node_mask & _rows_above_level(planes, layout, *splits[node])
        path_planes[node.bit_length() - 1] |= right_mask
        if 2 * node in splits:
            node_masks[2 * node] = node_mask ^ right_mask
        if 2 * node + 1 in splits:
            node_masks[2 * node + 1] = right_mask
    values_by_path = np.zeros(1 << depth)
    for leaf, value in leaf_values.items():
        values_by_path[
            (leaf << (depth + 1 - leaf.bit_length())) - len(values_by_path)
        ] = value
    return _decode_bit_planes(path_planes, n_rows), values_by_path


def _moments(labels: np.ndarray, residuals: np.ndarray) -> list[float]:
    predictions = labels - residuals
    return [
        predictions.sum(),
        _dot(predictions, predictions),
        _dot(predictions, labels),
    ]


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without ``np.dot``, whose threads would compete with other tasks."""
    return np.einsum("i,i", left, right)


def _n_levels(layout: Layout) -> int:
    return 1 << max(bits for *_, bits in layout)


def _word_bits(layout: Layout) -> list[int]:
    return list({word: shift + bits for word, shift, bits in layout}.values())


def _word_dtype(layout: Layout) -> np.dtype:
    return np.min_scalar_type((1 << max(_word_bits(layout), default=1)) - 1)
