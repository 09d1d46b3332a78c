"""Approximate nearest neighbours by multi-probe p-stable hashing.

Each hash table cuts space into cells by random projections of fixed width.
A query visits its own cell and then neighbouring ones, in the order in which
they are expected to hold near vectors: those behind the nearest cell walls
first. All vectors in visited cells are compared exactly, and the tables'
best candidates are merged.

Inner products become distances by one more coordinate, which brings all
vectors to equal length.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from verdure.llm.common import stored

PART_VECTORS = 50_000  #: vectors of a table that one task compares
BANDS = 6  #: bands of lengths that are searched apart; the last holds all shorter vectors


def probe_order(projections: int, probes: int) -> list[tuple[int, ...]]:
    """The likeliest sets of cell walls to cross, the own cell first.

    Walls are numbered by their distance from the query, nearest first; wall j
    and wall 2 * projections - 1 - j bound the same projection, so no set has both.
    """
    k = projections
    near = [j * (j + 1) / (4 * (k + 1) * (k + 2)) for j in range(1, k + 1)]
    cost = near + [1 - (2 * k + 1 - j) / (k + 1) + (2 * k + 1 - j) * (2 * k + 2 - j) / (4 * (k + 1) * (k + 2)) for j in range(k + 1, 2 * k + 1)]
    found: list[tuple[int, ...]] = [()]
    waiting = [(cost[0], (0,))]
    while waiting and len(found) < probes:
        total, walls = heapq.heappop(waiting)
        if len({min(j, 2 * k - 1 - j) for j in walls}) == len(walls):
            found.append(walls)
        last = walls[-1]
        if last + 1 < 2 * k:
            heapq.heappush(waiting, (total - cost[last] + cost[last + 1], (*walls[:-1], last + 1)))
            heapq.heappush(waiting, (total + cost[last + 1], (*walls, last + 1)))
    return found


@dataclass
class CellHash:
    """Hash tables over vectors of ``dimensions`` numbers, none longer than ``longest``."""

    dimensions: int
    longest: float
    tables: int = 12
    projections: int = 8
    width: float = 2.2
    probes: int = 60
    seed: int = 11

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.axes = rng.normal(size=(self.tables, self.dimensions + 1, self.projections))
        self.shifts = rng.random((self.tables, self.projections)) * self.width
        self.factors = rng.integers(1, 1 << 62, self.projections) * 2 + 1
        self.walls = probe_order(self.projections, self.probes)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's cell in every table."""
        scaled = vectors / self.longest
        last = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        places = np.einsum("nd,tdk->tnk", np.column_stack([scaled, last]), self.axes, optimize=True) + self.shifts[:, None]
        return (np.floor(places / self.width).astype(np.int64) * self.factors).sum(2)

    def visited(self, queries: np.ndarray) -> np.ndarray:
        """The cells that each query visits in every table (tables x queries x probes)."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        places = (np.einsum("nd,tdk->tnk", unit, self.axes[:, :-1], optimize=True) + self.shifts[:, None]) / self.width
        own = np.floor(places)
        gap = places - own
        walls = np.argsort(np.concatenate([gap, 1 - gap], 2), 2)  # a wall below projection i is i, above it i + projections
        step = np.where(walls < self.projections, -1, 1) * self.factors[walls % self.projections]
        home = (own.astype(np.int64) * self.factors).sum(2)
        return np.stack([home + sum((step[:, :, j] for j in crossed), np.zeros_like(home)) for crossed in self.walls], 2)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", **settings: float
) -> DataFrame:
    """For each query the ``count`` vectors with the largest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller id. A vector with the query's own id is no candidate.
    Vectors that are null, zero, or hold nulls or non-finite numbers take no part. Vectors with different numbers of
    dimensions are searched apart. Queries that find fewer than ``count`` vectors are compared with all.
    ``settings`` are those of :class:`CellHash`.
    """
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL").where(usable)

    vectors, queries = clean(vectors), clean(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    # lengths within a factor of two; those of unit vectors lie in the middle of a band
    band = F.coalesce(F.floor(F.log2(length) + 0.5), F.lit(-2000)).cast("int")
    groups = vectors.groupBy(F.size("vector").alias("dimensions"), band.alias("band")).agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"))
    groups = groups.orderBy("dimensions", F.desc("band")).collect()
    if not groups:
        return queries.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    # of equal vectors only the first ids can be among the nearest
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = vectors.withColumn("_nth", first).where(F.col("_nth") <= count + 1).drop("_nth")
    if len(groups) == 1:
        return _nearest(candidates, queries, groups, count, settings)
    candidates = stored(candidates.withColumn("band", band), "vectors")
    found = []
    for dimensions, own in itertools.groupby(groups, lambda g: g["dimensions"]):
        same = F.size("vector") == dimensions
        found.append(_nearest(candidates.where(same), queries.where(same), list(own), count, settings))
    return reduce(DataFrame.unionByName, found)


def _nearest(candidates: DataFrame, queries: DataFrame, groups: list[Row], count: int, settings: dict[str, float]) -> DataFrame:
    """Search vectors of one number of dimensions, each band of similar lengths with cells of its own size.

    Among vectors of very different lengths, the short ones would all look equally far away.
    """
    found = []
    for i, group in enumerate(groups[:BANDS]):
        rest = groups[i:] if i == BANDS - 1 else [group]
        hashing = CellHash(group["dimensions"], (group["longest"] or 1.0) * (1 + 1e-9), **settings)
        inside = candidates
        if len(groups) > 1:
            inside = candidates.where(F.col("band").between(rest[-1]["band"], group["band"])).drop("band")
        found.append(_search(inside, queries, hashing, -(-sum(g["n"] for g in rest) // PART_VECTORS), count))
    best = stored(found[0] if len(found) == 1 else _ranked(reduce(DataFrame.unionByName, found), count), "neighbours")
    few = queries.join(best.groupBy("query_id").count().where(F.col("count") >= count), queries["id"] == F.col("query_id"), "left_anti")
    if not few.isEmpty():
        parts = -(-sum(g["n"] for g in groups) // PART_VECTORS)
        everything = _search(candidates.select("id", "vector"), few, None, parts, count)
        best = best.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(everything)
    return best


def _ranked(pairs: DataFrame, count: int) -> DataFrame:
    """The best ``count`` vectors of each query."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _search(candidates: DataFrame, queries: DataFrame, hashing: CellHash | None, parts: int, count: int) -> DataFrame:
    """Best candidates among the cells that queries visit; without ``hashing``, among all."""
    kind = candidates.schema["vector"].dataType.simpleString()
    spread = math.isqrt(parts - 1) + 1  # a cell's vectors lie in so many parts, in case it holds very many

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 2000):
                part = batch.slice(a, 2000)
                ids = part.column("id").to_numpy()
                cells = hashing.cells(_matrix(part.column("vector"))) if hashing else np.zeros((1, len(ids)), np.int64)
                for table, cell in enumerate(cells):
                    where = (cell % parts + ids % spread) % parts
                    yield _rows(np.full(len(ids), table), where, 1, cell, ids, part.column("vector"), [[]] * len(ids))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                ids = part.column("id").to_numpy()
                visited = hashing.visited(_matrix(part.column("vector"))) if hashing else np.zeros((1, len(ids), 1), np.int64)
                for table, cells in enumerate(visited):
                    rows, where, lists = [], [], []
                    for k, own in enumerate(cells):
                        at = (own[:, None] % parts + np.arange(spread)) % parts
                        for p in np.unique(at):
                            rows.append(k)
                            where.append(p)
                            lists.append(np.unique(own[(at == p).any(1)]))
                    take = np.array(rows)
                    yield _rows(np.full(len(take), table), np.array(where), 0, np.zeros(len(take), np.int64), ids[take], part.column("vector").take(pa.array(take)), lists)

    schema = f"part long, kind int, cell long, id long, vector {kind}, cells array<long>"

    def _rows(table, where, kind_, cell, ids, vector, lists) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(table * parts + where), pa.array(np.full(len(ids), kind_, np.int32)), pa.array(cell), pa.array(ids), vector, pa.array(lists, pa.list_(pa.int64()))],
            ["part", "kind", "cell", "id", "vector", "cells"],
        )

    tables = hashing.tables if hashing else 1
    both = queries.mapInArrow(visit, schema).unionByName(candidates.mapInArrow(place, schema))
    dealt = both.repartitionByRange(tables * parts, "part").sortWithinPartitions("part", "kind", "cell")
    best = dealt.mapInArrow(_compare(count), "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"])
    return _ranked(best, count)


class _Best:
    """The best candidates so far of one part's queries."""

    def __init__(self, count: int):
        self.count, self.ids, self.vectors, self.cells, self.owners = count, [], [], [], []
        self.ready = False

    def add_queries(self, ids: np.ndarray, vectors: np.ndarray, cells: pa.Array) -> None:
        self.cells.append(cells.flatten().to_numpy())
        self.owners.append(np.repeat(np.arange(len(ids)) + sum(map(len, self.ids)), cells.value_lengths().to_numpy()))
        self.ids.append(ids)
        self.vectors.append(vectors)

    def _prepare(self) -> None:
        self.ids, self.vectors = np.concatenate(self.ids), np.concatenate(self.vectors)
        cells, owners = np.concatenate(self.cells), np.concatenate(self.owners)
        order = np.argsort(cells, kind="stable")
        self.cells, self.owners = cells[order], owners[order]
        self.least = np.full(len(self.ids), -np.inf)
        self.found, self.waiting, self.ready = [], 0, True

    def compare(self, cell: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        if not self.ready:
            if not self.ids:
                return
            self._prepare()
        a, b = np.searchsorted(self.cells, cell, "left"), np.searchsorted(self.cells, cell, "right")
        for c in range(a, b, 1000):
            for v in range(0, len(ids), 1000):
                owners, others = self.owners[c : min(c + 1000, b)], ids[v : v + 1000]
                # einsum sums every pair in the same order, so equal vectors get equal scores
                scores = np.einsum("qd,nd->qn", self.vectors[owners], vectors[v : v + 1000])
                row, column = np.nonzero((scores >= self.least[owners][:, None]) & (self.ids[owners][:, None] != others))
                self.found.append((owners[row], others[column], scores[row, column]))
                self.waiting += len(row)
                if self.waiting > 1_000_000:
                    self.trim()

    def trim(self) -> None:
        owner, other, score = (np.concatenate(x) for x in zip(*self.found))
        order = np.lexsort((other, -score, owner))
        owner, other, score = owner[order], other[order], score[order]
        start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
        rank = np.arange(len(owner)) - np.repeat(start, np.diff(np.append(start, len(owner))))
        last = rank == self.count - 1
        self.least[owner[last]] = score[last]
        keep = rank < self.count
        self.found, self.waiting = [(owner[keep], other[keep], score[keep])], int(keep.sum())

    def result(self) -> Iterator[pa.RecordBatch]:
        if self.ready and self.found:
            self.trim()
            owner, other, score = self.found[0]
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[owner]), pa.array(other), pa.array(score)], ["query_id", "vec_id", "score"])


def _compare(count: int):
    """Compare each part's queries, which come first, with the vectors of the cells they visit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, best = None, _Best(count)
        for batch in batches:
            parts, kinds, cells = (batch.column(c).to_numpy() for c in ("part", "kind", "cell"))
            ids = batch.column("id").to_numpy()
            cuts = np.flatnonzero((parts[1:] != parts[:-1]) | (kinds[1:] != kinds[:-1]) | (cells[1:] != cells[:-1])) + 1
            vectors = _matrix(batch.column("vector")) if batch.num_rows else None
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a == b:
                    continue
                if parts[a] != part:
                    yield from best.result()
                    part, best = parts[a], _Best(count)
                if kinds[a] == 0:
                    best.add_queries(ids[a:b], vectors[a:b], batch.column("cells").slice(a, b - a))
                else:
                    best.compare(int(cells[a]), ids[a:b], vectors[a:b])
        yield from best.result()

    return run
