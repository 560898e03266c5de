"""Compress vectors to short codes: each part of a vector is replaced by the nearest entry of a small codebook.

Vectors become whole numbers on a fixed grid and are cut into parts. Each part position has its own codebook, fitted
by Lloyd's rounds: assign every part to its nearest entry, then move each entry to the mean of its parts.

The rounds need not look at every part. Once, before the first round, each task builds cover trees over its blocks
of ``BLOCK`` vectors, one for each part position. A node is a ball around one of its points. The points within half
its radius of that one stay with it, the others are covered by balls of half the radius, and so on. Points are
stored in tree order, so a node is a range of them. In each round, a whole subtree goes to an entry at once if the
triangle inequality says that no point of the ball can be as near to another one, and its sum comes from two
cumulative sums. Only nodes for which that is open are looked into, and what is still open at the end is compared
exactly. So the result is that of comparing everything, whatever the trees look like, and rows can lie in any order.

The trees are written to the session's shared checkpoint folder and read in each round. What leaves a task are sums
for each codebook entry.

* Vectors that are NULL, empty, or hold a NULL or a number that is not finite are dropped, as are those that have
  another length than the vector with the smallest key.
* Numbers beyond what keeps squared distances within 64 bits (at 64 components 32,768) count as that limit.
* Codebooks start from the vectors with the smallest keys. With fewer vectors than entries, codebooks are shorter.
* Rows that repeat count each time. If a length does not divide evenly, some parts are one component longer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import fits_broadcast
from ..session import work_path

GRID = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
BLOCK = 4096
# Few blocks to a row group, so that a reader holds few of them at once.
BLOCK_OPTIONS = {"parquet.block.row.count.limit": "8"}


def on_grid(vectors: np.ndarray, grid: int = GRID) -> np.ndarray:
    """Whole numbers ``floor(grid * x)``, within a limit that keeps all squared distances in 64 bits."""
    limit = 2.0 ** ((62 - int(vectors.shape[1]).bit_length()) // 2)
    return np.clip(np.floor(vectors.astype(np.float64) * grid), -limit, limit).astype(np.int32)


def cut_points(width: int, parts: int = PARTS) -> list[int]:
    """Where the parts of a vector begin, and its end."""
    return [i * width // parts for i in range(parts + 1)]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the last axis, exactly."""
    apart = a.astype(np.int64) - b
    return np.einsum("...i,...i->...", apart, apart)


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``points`` in their tree, and its nodes from the top as rows (level, first, end, squared radius).

    A node holds the points ``first`` to ``end`` of that order, all within the radius of the first one. Single
    points and sets of equal ones are not divided further.
    """
    order = np.arange(len(points))
    first, end = np.array([0]), np.array([len(points)])
    radius = np.array([squared(points, points[0]).max()])
    nodes, level, reach = [np.stack([[0], first, end, radius], axis=1)], 0, int(radius[0])
    while reach > 0:
        reach, level = reach // 4, level + 1
        split = radius > reach
        if not split.any():
            continue
        kept = first[~split], end[~split], radius[~split]
        first, end = first[split], end[split]
        # Cover each node's points by balls around its first open point, in all nodes at once.
        node = np.repeat(np.arange(len(first)), end - first)
        place = np.arange(len(node)) - np.repeat(np.cumsum(end - first) - (end - first), end - first) + first[node]
        ball, centre_of = np.zeros(len(node), np.int64), np.zeros(len(node), bool)
        away, open_at, balls = np.zeros(len(node), np.int64), np.arange(len(node)), 0
        while len(open_at):
            owner = node[open_at]
            is_first = np.r_[True, owner[1:] != owner[:-1]]
            centre = open_at[is_first][np.cumsum(is_first) - 1]
            distance = squared(points[order[place[open_at]]], points[order[place[centre]]])
            near = distance <= reach
            ball[open_at[near]], away[open_at[near]] = balls, distance[near]
            centre_of[open_at[is_first]] = True
            open_at, balls = open_at[~near], balls + 1
        # Points of a ball side by side, its centre first.
        sorted_at = np.lexsort((~centre_of, ball, node))
        order[place] = order[place[sorted_at]]
        starts = np.flatnonzero(centre_of[sorted_at])
        sizes = np.diff(np.r_[starts, len(node)])
        first, radius = place[starts], np.maximum.reduceat(away[sorted_at], starts)
        end = first + sizes
        several = sizes > 1
        first, end, radius = first[several], end[several], radius[several]
        nodes.append(np.stack([np.full(len(first), level), first, end, radius], axis=1))
        first, end, radius = (np.concatenate(pair) for pair in zip(kept, (first, end, radius)))
    return order, np.concatenate(nodes)


def assign(points: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subtrees (first, end, entry) that go to an entry whole, and the entry of each point or -1 if in one."""
    whole, open_point = [np.zeros((0, 3), np.int64)], np.ones(len(points), bool)
    for level in np.split(nodes, np.flatnonzero(np.diff(nodes[:, 0])) + 1):
        level = level[open_point[level[:, 1]]]
        distance = np.sqrt(squared(points[level[:, 1], None], entries[None]).astype(np.float64))
        best = distance.argmin(axis=1)
        nearest = distance[np.arange(len(level)), best]
        distance[np.arange(len(level)), best] = np.inf
        # All of the ball is nearer to the best entry than to any other, with room for rounding.
        sure = (nearest + 2 * np.sqrt(level[:, 3].astype(np.float64))) * (1 + 1e-9) + 1e-6 < distance.min(axis=1)
        found = np.column_stack([level[sure, 1:3], best[sure]])
        for start, end, _ in found:
            open_point[start:end] = False
        whole.append(found)
    entry = np.full(len(points), -1)
    rest = np.flatnonzero(open_point)
    entry[rest] = squared(points[rest, None], entries[None]).argmin(axis=1)
    return np.concatenate(whole), entry, rest


def entry_sums(points: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each entry, the number of points nearest to it and their sum."""
    counted = np.column_stack([np.ones(len(points), np.int64), points])
    upto = np.concatenate([np.zeros((1, counted.shape[1]), np.int64), np.cumsum(counted, axis=0)])
    whole, entry, rest = assign(points, nodes, entries)
    sums = np.zeros((len(entries), counted.shape[1]), np.int64)
    np.add.at(sums, whole[:, 2], upto[whole[:, 1]] - upto[whole[:, 0]])
    np.add.at(sums, entry[rest], counted[rest])
    return sums


def nearest_entries(points: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each point."""
    whole, entry, _ = assign(points, nodes, entries)
    for first, end, best in whole:
        entry[first:end] = best
    return entry


def usable(vector: Column) -> Column:
    """A vector that has components, all of them finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def plant_trees(vectors: DataFrame, kept: list[str], parts: int, block: int, grid: int) -> DataFrame:
    """One row for each block of vectors: its ``kept`` columns, and points, order and nodes of each part's tree."""
    trees = [T.StructField(f"{name}_{p}", T.BinaryType()) for p in range(parts) for name in ("points", "order", "nodes")]
    rows = T.StructField("rows", T.ArrayType(T.StructType([vectors.schema[c] for c in kept])))

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def trees_of(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = on_grid(np.asarray(batch.column("_vector").flatten()).reshape(batch.num_rows, -1), grid)
            given = pa.StructArray.from_arrays([batch.column(c) for c in kept], kept)
            columns = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), given)]
            cuts = cut_points(values.shape[1], parts)
            for start, end in zip(cuts, cuts[1:]):
                order, nodes = cover_tree(values[:, start:end])
                stored = values[order, start:end], order.astype("<i4"), nodes.astype("<i8")
                columns += [pa.array([a.tobytes()], pa.binary()) for a in stored]
            return pa.RecordBatch.from_arrays(columns, ["rows", *[t.name for t in trees]])

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= block:
                table = pa.Table.from_batches(waiting).combine_chunks()
                full = table.num_rows - table.num_rows % block
                for part in table.slice(0, full).to_batches(max_chunksize=block):
                    yield trees_of(part)
                waiting = table.slice(full).to_batches()
        for part in pa.Table.from_batches(waiting).combine_chunks().to_batches() if waiting else []:
            if part.num_rows:
                yield trees_of(part)

    return vectors.mapInArrow(plant, T.StructType([rows, *trees]))


def _tree(batch: pa.RecordBatch, row: int, part: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    read = lambda name, kind: np.frombuffer(batch.column(f"{name}_{part}")[row].as_buffer(), kind)
    order = read("order", "<i4")
    return read("points", "<i4").reshape(len(order), width), order, read("nodes", "<i8").reshape(-1, 4)


def fit_codebooks(trees: DataFrame, codebooks: list[np.ndarray], rounds: int = ROUNDS) -> list[np.ndarray]:
    """The codebooks after ``rounds`` of assigning all parts and moving each entry to the mean of its own, rounded down."""
    for _ in range(rounds):
        known = codebooks

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in known]
            for batch in batches:
                for row in range(batch.num_rows):
                    for p, entries in enumerate(known):
                        points, _, nodes = _tree(batch, row, p, entries.shape[1])
                        sums[p] += entry_sums(points, nodes, entries)
            flat = np.concatenate([s.ravel() for s in sums])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["at", "total"])

        # One row for each number of the codebooks, however many vectors there are.
        totals = trees.select([c for c in trees.columns if c.startswith(("points", "order", "nodes"))]).mapInArrow(add_up, "at long, total long")
        found = np.array([r["s"] for r in totals.groupBy("at").agg(F.sum("total").alias("s")).orderBy("at").collect()], np.int64)
        codebooks, start = [], 0
        for entries in known:
            size = len(entries) * (entries.shape[1] + 1)
            sums = found[start : start + size].reshape(len(entries), -1)
            start += size
            codebooks.append(np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), entries))
    return codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all numbers of the codebooks, by part, entry and position, with commas between them."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    carried: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    block: int = BLOCK,
    grid: int = GRID,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Rows of (``key``, ``carried``, ``code``, ``error``) for all usable vectors, and the codebooks.

    ``carried`` columns must not be named ``code``, ``error`` or ``_vector``; all other columns are left out.
    ``code`` has two hexadecimal digits for each part, the index of its entry. ``error`` is the squared distance
    between a vector and what its code stands for, on the grid.
    """
    spark, kept = vectors.sparkSession, [key, *carried]
    good = vectors.where(usable(F.col(vector))).select(*kept, F.col(vector).cast("array<double>").alias("_vector"))
    starts = good.orderBy(F.col(key).asc_nulls_last(), "_vector").limit(1).collect()
    width = len(starts[0]["_vector"]) if starts else parts
    good = good.where(F.size("_vector") == width)
    starts = good.orderBy(F.col(key).asc_nulls_last(), "_vector").limit(entries).collect()
    first = on_grid(np.array([r["_vector"] for r in starts]).reshape(-1, width), grid)
    cuts = cut_points(width, parts)
    path = work_path(spark, "vector_trees")
    plant_trees(good, kept, parts, block, grid).write.options(**BLOCK_OPTIONS).parquet(path)
    trees = spark.read.parquet(path)
    codebooks = [first[:, a:b].astype(np.int64) for a, b in zip(cuts, cuts[1:])]
    codebooks = fit_codebooks(trees, codebooks, rounds) if starts else codebooks
    schema = T.StructType([good.schema[c] for c in kept] + [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                rows = batch.column("rows")[row].values
                codes, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for p, book in enumerate(codebooks):
                    points, order, nodes = _tree(batch, row, p, book.shape[1])
                    codes[order, p] = found = nearest_entries(points, nodes, book)
                    error[order] += squared(points, book[found])
                columns = [rows.field(i) for i in range(len(kept))]
                columns += [pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return trees.mapInArrow(encode, schema), codebooks


def add_group_total(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rows`` plus ``name``, the sum of ``value`` over all rows with an equal ``group``; NULLs are one group."""
    totals = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name))
    totals = F.broadcast(totals) if fits_broadcast(totals) else totals.hint("merge")
    return rows.join(totals, rows[group].eqNullSafe(F.col("_group"))).drop("_group")
