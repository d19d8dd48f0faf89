"""Exact top-k search by inner product, as a Voronoi join.

Vectors fall into the cells of sampled pivots. For a vector y of cell c, at distance r from
pivot p, the score of a query q lies between ``q.p - |q| r`` and ``q.p + |q| r``. The
smallest distances of each cell, a bounded summary, therefore give every query a score
that its k-th best reaches, and from it the least distance at which a vector of a cell can
still matter. Queries are grouped by their pivots; a vector is copied only to the groups
in which it can matter, and each group is solved on its own in chunks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources import storage

#: Pivots for small tables; larger ones get a quarter of the square root of their row count.
PIVOTS = 64
GROUP_QUERIES = 4096
CHUNK_VECTORS = 1 << 16


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows; in floating point where that is exact."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def best(scored: np.ndarray, ids: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row its best columns that reach its floor: highest score first, then smallest id, without its own id."""
    low = np.iinfo(np.int64).min
    for row, values in enumerate(scored):
        values = np.where(ids == own[row], low, values)
        least = np.partition(values, -k)[-k] if len(values) > k else low
        near = np.flatnonzero((values >= max(least, floors[row])) & (ids != own[row]))
        yield row, near[np.lexsort((ids[near], -values[near]))[:k]]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors.astype(float) ** 2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors.astype(float) @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds the nearest pivot (``cell``) and the distance to it, rounded up a little against rounding errors."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(matrix(batch.column(1)), pivots)
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far[np.arange(len(cell)), cell] * (1 + 1e-9) + 1e-6)], ["id", "v", "cell", "far"])

    return vectors.select("id", "v").mapInArrow(assign, "id bigint, v array<bigint>, cell bigint, far double")


def lists(chosen: np.ndarray) -> pa.ListArray:
    """For each row of a table of flags, the numbers of the columns that are set."""
    ends = np.append(0, np.cumsum(chosen.sum(axis=1)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(chosen)[1]))


def spread(ids: np.ndarray) -> np.ndarray:
    """A number for each id, to deal rows out evenly."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64)


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


def with_floors(queries: DataFrame, pivots: np.ndarray, nearest: np.ndarray) -> DataFrame:
    """Adds ``least``, a score that the k-th best of each query reaches.

    ``nearest`` holds the k + 1 smallest distances of each cell (infinite where it has
    fewer vectors); one more than k, as a query may itself be among them.
    """
    k = nearest.shape[1] - 1

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            vectors = matrix(batch.column(1)).astype(float)
            length, middle = np.sqrt((vectors**2).sum(axis=1)) + 1e-9, vectors @ pivots.T
            least = np.array([np.partition((m[:, None] - size * nearest).ravel(), -(k + 1))[-(k + 1)] for m, size in zip(middle, length)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least - np.where(np.isfinite(least), 1e-9 * np.abs(least) + 1e-3, 0))], ["id", "v", "cell", "least"])

    return queries.select("id", "v", "cell").mapInArrow(bound, "id bigint, v array<bigint>, cell bigint, least double")


def distances_that_matter(batch: pa.RecordBatch, pivots: np.ndarray) -> np.ndarray:
    """For each query and cell, the distance from the pivot from which a vector can reach the query's floor."""
    vectors = matrix(batch.column(1)).astype(float)
    return (batch.column(3).to_numpy()[:, None] - vectors @ pivots.T) / (np.sqrt((vectors**2).sum(axis=1)) + 1e-9)[:, None] - 1e-6


def least_distances(queries: DataFrame, pivots: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each query group and cell, the least of :func:`distances_that_matter`."""
    shape = (int(groups.max()) + 1, len(pivots))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.full(shape, np.inf)
        for batch in pieces(batches):
            np.minimum.at(found, groups[batch.column(2).to_numpy()], distances_that_matter(batch, pivots))
        group, cell = np.nonzero(found < np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(cell), pa.array(found[group, cell])], ["grp", "cell", "least"])

    least = np.full(shape, np.inf)
    for row in queries.mapInArrow(bound, "grp bigint, cell bigint, least double").groupBy("grp", "cell").agg(F.min("least")).collect():
        least[row[0], row[1]] = row[2]
    return least


def chunks_of_cells(sizes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first chunk of each cell and its number of chunks: one for each part of a large cell, shared by small ones of a group."""
    parts, first = np.maximum(-(-sizes // CHUNK_VECTORS), 1), np.zeros(len(sizes), np.int64)
    chunk, room = -1, 0
    for cell in np.lexsort((groups, parts > 1)):
        if parts[cell] > 1 or sizes[cell] > room:
            chunk, room = chunk + 1, CHUNK_VECTORS
        first[cell] = chunk
        room -= sizes[cell]
        chunk += parts[cell] - 1
    return first, parts


def top_k(vectors: DataFrame, is_query: Column, k: int, pivots: int | None = None) -> DataFrame:
    """The ``k`` best vectors of each query: query_id, rank (from 1), id, score; ties go to the smaller id.

    ``vectors`` has a bigint ``id`` and an array of integers ``v``; queries are those of
    its rows where ``is_query`` holds, and are no candidates for themselves. Rows without
    an id or vector take no part, of rows that share an id the smallest vector counts, and
    shorter vectors are filled up with zeros. Fewer than ``k`` others give fewer rows. About
    ``pivots`` vectors, their summaries and a table of groups by cells pass through Spark's
    driver; unless given, their number grows with the square root of the rows.
    """
    spark, folder = vectors.sparkSession, storage.shared_work_dir(vectors.sparkSession, "nearest")
    single = vectors.filter("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v"))
    single.write.parquet(f"{folder}/single")
    single = spark.read.parquet(f"{folder}/single")
    total, width = single.agg(F.count("*"), F.max(F.size("v"))).first()
    if not total or not width:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    single = single.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), width - F.size("v"))))
    share = (pivots or max(PIVOTS, math.isqrt(total) // 4)) / total
    chosen = single.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < F.lit(math.ceil(share * (1 << 40)))).select("v").collect()
    points = np.unique(np.array([r.v for r in chosen] or [[0] * width], float), axis=0)
    assign_cells(single, points).write.parquet(f"{folder}/cells")
    data = spark.read.parquet(f"{folder}/cells")

    inner = Window.partitionBy("cell").orderBy("far", "id")
    nearest = np.full((len(points), k + 1), np.inf)
    for row in data.select("cell", "far", "id").withColumn("n", F.row_number().over(inner)).filter(F.col("n") <= k + 1).collect():
        nearest[row.cell, row.n - 1] = row.far
    with_floors(data.filter(is_query), points, nearest).write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    sizes, asked, reach = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64), np.full(len(points), -np.inf)
    for row in data.groupBy("cell").agg(F.count("*"), F.max("far")).collect():
        sizes[row[0]], reach[row[0]] = row[1], row[2]
    for row in queries.groupBy("cell").count().collect():
        asked[row[0]] = row[1]

    # Neighbouring cells share a group of queries; each group has slots of bounded size.
    wanted = max(min(math.isqrt(len(points)), math.ceil(asked.sum() / GROUP_QUERIES)), 1)
    groups = _distances(points, points[:wanted]).argmin(axis=1)
    slots = np.maximum(-(-np.bincount(groups, asked, wanted).astype(np.int64) // GROUP_QUERIES), 1)
    first_slot, group_of_slot = np.cumsum(slots) - slots, np.repeat(np.arange(wanted), slots)
    least = least_distances(queries, points, groups)
    first, parts = chunks_of_cells(sizes, groups)
    chunk_of, cell_of = np.array(sorted((first[c] + n, c) for c in range(len(points)) for n in range(parts[c]))).T
    chunk_starts = np.searchsorted(chunk_of, np.arange(chunk_of[-1] + 1))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            matters = distances_that_matter(batch, points) <= reach
            grp, ids = groups[batch.column(2).to_numpy()], batch.column(0).to_numpy()
            slot = first_slot[grp] + spread(ids) % slots[grp]
            chunks = lists(np.logical_or.reduceat(matters[:, cell_of], chunk_starts, axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(slot), chunks, batch.column(0), batch.column(1), batch.column(3)], ["slot", "chunk", "id", "v", "least"])

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            cell, ids = batch.column(2).to_numpy(), batch.column(0).to_numpy()
            needed = batch.column(3).to_numpy()[:, None] >= least[group_of_slot][:, cell].T
            chunk = first[cell] + spread(ids) % parts[cell]
            yield pa.RecordBatch.from_arrays([lists(needed), pa.array(chunk), batch.column(0), batch.column(1)], ["slot", "chunk", "id", "v"])

    asking = queries.mapInArrow(visit, "slot bigint, chunk array<bigint>, id bigint, v array<bigint>, least double")
    asking = asking.select("slot", F.explode("chunk").alias("chunk"), "id", "v", "least")
    asked_of = data.select("id", "v", "cell", "far").mapInArrow(copy, "slot array<bigint>, chunk bigint, id bigint, v array<bigint>")
    asked_of = asked_of.select(F.explode("slot").alias("slot"), "chunk", "id", "v")

    def solve(asking: pa.Table, data: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(data):
            own, ids, floors = asking["id"].to_numpy(), data["id"].to_numpy(), asking["least"].to_numpy()
            left, right = (matrix(t["v"].combine_chunks()) for t in (asking, data))
            for at in range(0, len(own), 256):
                scored = scores(left[at : at + 256], right)
                found += [(np.full(len(near), own[at + row]), ids[near], scored[row, near]) for row, near in best(scored, ids, own[at : at + 256], floors[at : at + 256], k)]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    keys = ("slot", "chunk")
    partial = asking.groupBy(*keys).cogroup(asked_of.groupBy(*keys)).applyInArrow(solve, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return partial.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_numbers(embedding: Column, scale: int = 64) -> Column:
    """Each component scaled and rounded down; null for a vector with a null or non-finite component."""
    fine = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(fine, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all embeddings."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("v"))
    return top_k(vectors, F.col("id") % 20 == 0, 20).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
