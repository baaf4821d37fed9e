"""Compressing vectors to a few bytes: every part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in Lloyd's rounds over all vectors, exactly and in whole numbers.  Both the parts of a block of
vectors and the entries lie in trees of bounding boxes that are walked together.  Distances between boxes rule out
entries for whole nodes of parts.  A node that is left with one entry goes to it undivided, with the sum it has kept;
only in leaves that stay uncertain are distances of single parts calculated.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from meterlake.llm.common import slices
from meterlake.session import materialize

#: Vectors whose parts share a tree, and about as many parts as a leaf holds.
BLOCK_ROWS, LEAF = 10_000, 16
FAR = 2 ** 62


class Boxes(NamedTuple):
    """The nodes of one level of a tree: bounds of their points, how many they hold and their sum."""

    low: np.ndarray
    high: np.ndarray
    count: np.ndarray
    total: np.ndarray


def cuts(points: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin in the tree's order of points, and the end of the last."""
    return points * np.arange(2 ** level + 1) // 2 ** level


def tree_order(points: np.ndarray, levels: int) -> np.ndarray:
    """Order of points in which every node of a tree lies together; each is halved along its widest side."""
    order = np.arange(len(points))
    for level in range(levels):
        ends, placed = cuts(len(points), level), points[order]
        sides = np.maximum.reduceat(placed, ends[:-1]) - np.minimum.reduceat(placed, ends[:-1])
        node = np.repeat(np.arange(2 ** level), np.diff(ends))
        order = order[np.lexsort((placed[np.arange(len(points)), sides.argmax(1)[node]], node))]
    return order


def tree_boxes(placed: np.ndarray, levels: int) -> list[Boxes]:
    """Boxes of all levels, the root first, of points in tree order.  Nodes of the last level may be empty."""
    ends = cuts(len(placed), levels)
    held, starts = np.diff(ends), ends[:-1]
    shape = (len(held), placed.shape[1])
    level = Boxes(np.full(shape, FAR), np.full(shape, -FAR), held, np.zeros(shape, np.int64))
    full = held > 0
    for array, fold in ((level.low, np.minimum), (level.high, np.maximum), (level.total, np.add)):
        array[full] = fold.reduceat(placed, starts[full])
    found = [level]
    while len(found[0].count) > 1:
        low, high, count, total = found[0]
        found.insert(0, Boxes(np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]),
                              count[::2] + count[1::2], total[::2] + total[1::2]))
    return found


def part_levels(points: int) -> int:
    return max(0, (points - 1) // LEAF).bit_length()


class Assignment(NamedTuple):
    """Nodes of parts that go to one entry as a whole, as (level, nodes, entries), and single parts with theirs."""

    whole: list[tuple[int, np.ndarray, np.ndarray]]
    places: np.ndarray
    entries: np.ndarray


def nearest_entries(placed: np.ndarray, boxes: list[Boxes], codebook: np.ndarray) -> Assignment:
    """The nearest entry of every part, the first of equally near ones; ``placed`` holds the parts in tree order."""
    names = np.sort(np.unique(codebook, axis=0, return_index=True)[1])  # later copies of an entry never win
    levels = (len(names) - 1).bit_length()
    names = names[tree_order(codebook[names], levels)]
    entries = tree_boxes(codebook[names], levels)
    node, entry, level, entry_level, whole = np.zeros(1, int), np.zeros(1, int), 0, 0, []
    while True:
        parts, books = boxes[level], entries[entry_level]
        apart = np.maximum(np.maximum(books.low[entry] - parts.high[node], parts.low[node] - books.high[entry]), 0)
        across = np.maximum(books.high[entry] - parts.low[node], parts.high[node] - books.low[entry])
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        reach = np.minimum.reduceat((across ** 2).sum(1), starts)
        sizes = np.diff(starts, append=len(node))
        keep = (apart ** 2).sum(1) <= np.repeat(reach, sizes)
        node, entry = node[keep], entry[keep]
        if entry_level == levels:
            alone = np.bincount(node, minlength=len(parts.count))[node] == 1
            whole.append((level, node[alone], names[cuts(len(names), levels)[entry[alone]]]))
            node, entry = node[~alone], entry[~alone]
        if not len(node) or (level == len(boxes) - 1 and entry_level == levels):
            break
        for_parts, for_entries = level < len(boxes) - 1, entry_level < levels
        if for_parts:
            node, entry, level = np.concatenate([2 * node, 2 * node + 1]), np.tile(entry, 2), level + 1
        if for_entries:
            node, entry, entry_level = np.tile(node, 2), np.concatenate([2 * entry, 2 * entry + 1]), entry_level + 1
        filled = (boxes[level].count[node] > 0) & (entries[entry_level].count[entry] > 0)
        node, entry = node[filled], entry[filled]
        by_node = np.argsort(node, kind="stable")
        node, entry = node[by_node], entry[by_node]
    if not len(node):
        return Assignment(whole, np.empty(0, int), np.empty(0, int))
    # Every part of an uncertain leaf against the entries that the leaf has left.
    ends, name = cuts(len(placed), len(boxes) - 1), names[cuts(len(names), levels)[entry]]
    sizes = (ends[1:] - ends[:-1])[node]
    pair = np.repeat(np.arange(len(node)), sizes)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + ends[node][pair]
    distance = ((placed[place] - codebook[name[pair]]) ** 2).sum(1)
    best = np.lexsort((name[pair], distance, place))
    best = best[np.diff(place[best], prepend=-1) > 0]
    return Assignment(whole, place[best], name[pair[best]])


class Block(NamedTuple):
    """The parts of a block of vectors by position: in tree order, and which vector each is of."""

    placed: np.ndarray  # position, place, component
    order: np.ndarray  # position, place


def plant(terms: np.ndarray, parts: int) -> Block:
    split = terms.reshape(len(terms), parts, -1).transpose(1, 0, 2)
    order = np.stack([tree_order(p, part_levels(len(p))) for p in split])
    return Block(np.take_along_axis(split, order[..., None], 1), order)


def entry_totals(block: Block, codebooks: np.ndarray) -> np.ndarray:
    """For every position and entry, the number of its parts and their sum."""
    totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for placed, codebook, total in zip(block.placed, codebooks, totals, strict=True):
        boxes = tree_boxes(placed, part_levels(len(placed)))
        found = nearest_entries(placed, boxes, codebook)
        for level, node, entry in found.whole:
            np.add.at(total[:, 0], entry, boxes[level].count[node])
            np.add.at(total[:, 1:], entry, boxes[level].total[node])
        np.add.at(total[:, 0], found.entries, 1)
        np.add.at(total[:, 1:], found.entries, placed[found.places])
    return totals


def block_codes(block: Block, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry of every part (a row per vector), and every vector's squared distances to them in total."""
    codes, errors = np.zeros(block.order.shape[::-1], np.uint8), np.zeros(block.order.shape[1], np.int64)
    for at, (placed, order, codebook) in enumerate(zip(*block, codebooks, strict=True)):
        entry = np.empty(len(placed), int)
        found = nearest_entries(placed, tree_boxes(placed, part_levels(len(placed))), codebook)
        entry[found.places] = found.entries
        for level, nodes, entries in found.whole:
            ends = cuts(len(placed), level)
            sizes = (ends[1:] - ends[:-1])[nodes]
            entry[np.arange(sizes.sum()) + np.repeat(ends[nodes] - np.cumsum(sizes) + sizes, sizes)] = np.repeat(entries, sizes)
        codes[order, at] = entry
        errors[order] += ((placed - codebook[entry]) ** 2).sum(1)
    return codes, errors


def _unpack(row: dict, parts: int) -> Block:
    order = np.frombuffer(row["order"], np.int64).reshape(parts, -1)
    return Block(np.frombuffer(row["placed"], np.int64).reshape(*order.shape, -1), order)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` without ``terms``, but with ``codes`` (a byte per part) and ``error``; and the codebooks.

    ``terms`` holds whole numbers.  Each vector is cut into ``parts`` equal parts; where the longest vector's width
    does not divide evenly, and in shorter vectors, zeros fill up.  A position's codebook starts as that part of the
    ``entries`` (at most 256) rows with the smallest ``id``, equal ids in order of their terms.  Each round assigns
    every part to the nearest entry (equally near: the first) and moves each entry to the componentwise mean of its
    parts, rounded down; entries without parts stay.  ``error`` is a vector's squared distance to its code.  Rows with
    a null id or null terms are left out; repeated rows each count.  Columns of ``vectors`` named ``codes`` or
    ``error`` are replaced.  Codebooks: position, entry, component.
    """
    vectors = materialize(vectors.where("id is not null and terms is not null"))
    width = max(1, -(-(vectors.agg(F.max(F.size("terms"))).first()[0] or 0) // parts)) * parts
    last = vectors.select("id").orderBy("id").limit(entries).agg(F.max("id")).first()[0]
    first = vectors.where(F.col("id") <= F.lit(last)).select("id", "terms").orderBy("id", "terms").limit(entries).collect()
    seeds = np.array([[*r.terms, *[0] * (width - len(r.terms))] for r in first], np.int64).reshape(len(first), parts, width // parts)
    codebooks = seeds.transpose(1, 0, 2)

    carried = [f for f in vectors.schema if f.name not in ("terms", "codes", "error")]
    block_type = StructType([StructField("rows", ArrayType(StructType(carried))), StructField("placed", BinaryType()),
                             StructField("order", BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK_ROWS):
            rows, lists = batch.column(0), batch.column(1)
            terms, sizes = np.zeros((len(rows), width), np.int64), lists.value_lengths().to_numpy()
            terms[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            block = plant(terms, parts)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                 *(pa.array([array.tobytes()], pa.binary()) for array in block)], ["rows", "placed", "order"])

    blocks = materialize(vectors.select(F.struct(*(f.name for f in carried)).alias("row"), "terms")
                         .mapInArrow(pack, block_type))

    for _ in range(rounds if len(first) else 0):
        def add_up(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            totals = sum(entry_totals(_unpack(row, parts), codebooks)
                         for batch in batches for row in batch.select(["placed", "order"]).to_pylist())
            if isinstance(totals, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["cell", "total"])

        cells = blocks.mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total")).orderBy("cell").collect()
        totals = np.array([r[1] for r in cells], np.int64).reshape(parts, len(first), -1)
        count = totals[..., :1]
        codebooks = np.where(count > 0, totals[..., 1:] // np.maximum(count, 1), codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                codes, errors = block_codes(_unpack(row.select(["placed", "order"]).to_pylist()[0], parts), codebooks)
                yield pa.RecordBatch.from_arrays(
                    [*row.column("rows").flatten().flatten(), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                    [*(f.name for f in carried), "codes", "error"])

    coded = StructType([*carried, StructField("codes", BinaryType()), StructField("error", LongType())])
    return blocks.mapInArrow(encode, coded), codebooks
