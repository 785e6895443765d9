"""Exact nearest vectors by inner product, with bounds from a table of distances to pivots.

Every vector's distances to a few pivot vectors are computed once.  By the
triangle inequality they bound its distance to any query from below, and with
both lengths its inner product from above.  Vectors that lie close together
share one bound.  A task takes its candidates in the order of their bounds and
leaves out those whose bound is below the k-th best score found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import run_folder

PIVOTS = 32
#: Vectors from which the pivots are chosen; their scores also give each query its first limit.
SAMPLE = 4096
#: Neighbouring vectors that share one bound.
GROUP = 512
#: Most candidates, and about as many queries, that one task compares.
BLOCK = 1 << 16


def scaled_vectors(df: DataFrame, id_column: str, vector_column: str, query: Column, scale: int) -> DataFrame:
    """(id, asked, code): components as whole numbers floor(scale * x), of usable rows only."""
    vector = F.col("vector")
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = df.select(df[id_column].cast("long").alias("id"), F.coalesce(query, F.lit(False)).alias("asked"),
                     df[vector_column].alias("vector")).where(F.col("id").isNotNull() & usable & (F.size("vector") > 0))
    code = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.select("id", "asked", code.alias("code"))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen before."""
    chosen = [int(np.square(sample).sum(1).argmax())]
    apart = np.square(sample - sample[chosen[0]]).sum(1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, np.square(sample - sample[chosen[-1]]).sum(1))
    return sample[chosen]


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = np.square(x).sum(1)[:, None] + np.square(pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def number_kind(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type that multiplies rows of both without rounding."""
    most = np.sqrt(np.square(a.astype(float)).sum(1).max(initial=0) * np.square(b.astype(float)).sum(1).max(initial=0))
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64


def keep_best(query: np.ndarray, score: np.ndarray, item: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores of each query, best first; ties go to the smaller item."""
    order = np.lexsort((item, -score, query))
    first = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < k]


def search_block(queries: np.ndarray, own: np.ndarray, limit: np.ndarray, pivots: np.ndarray,
                 groups: list[dict], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, score, item) of each query's k best items in ``groups`` that reach its limit.

    A group has ``ids``, ``codes``, the largest squared length ``norm``, and its
    smallest and largest distance to each pivot, ``low`` and ``high``.
    """
    norm = np.square(queries.astype(float)).sum(1)
    to_pivots = distances(queries.astype(float), pivots)
    bound = np.empty((len(groups), len(queries)))
    for g, group in enumerate(groups):
        apart = np.maximum(group["low"] - to_pivots, to_pivots - group["high"]).max(1).clip(0)
        total = norm + group["norm"]
        bound[g] = (total - apart ** 2) / 2 + 1e-7 * total  # the last term covers rounding
    kind = number_kind(queries, np.concatenate([g["codes"] for g in groups]))
    queries, limit = queries.astype(kind), limit.copy()
    found = [np.zeros(0, np.int64)] * 3
    for g in np.argsort(-bound.max(1), kind="stable"):
        active = np.flatnonzero(bound[g] >= limit)
        if not len(active):
            continue
        scores = queries[active] @ groups[g]["codes"].astype(kind).T
        # Without rounding, so that a limit beyond 2**53 is not passed over.
        reached = scores >= (limit[active] if kind == np.int64 else limit[active].astype(kind))[:, None]
        row, column = np.nonzero(reached & (own[active][:, None] != groups[g]["ids"]))
        new = active[row], scores[row, column].astype(np.int64), groups[g]["ids"][column]
        found = [np.concatenate(pair) for pair in zip(found, new)]
        best = keep_best(*found, k)
        found = [part[best] for part in found]
        count = np.bincount(found[0], minlength=len(queries))
        full = np.flatnonzero(count >= k)
        limit[full] = np.maximum(limit[full], found[1][np.cumsum(count)[full] - 1])
    return tuple(found)


def _matrix(codes: pa.Array, width: int) -> np.ndarray:
    return codes.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _packed(*arrays: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(a).tobytes() for a in arrays]


def nearest_vectors(df: DataFrame, query: Column, k: int = 20, scale: int = 64, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query row with all other rows.

    ``query`` tells which rows are queries.  Components count as floor(scale *
    x).  Equal scores are ranked by ascending id; with fewer than k other rows,
    all are returned.  Rows with a null id, or whose vector is null, empty or
    holds a null or non-finite component, take no part, nor do vectors of
    another length than most have.  Rows with the query's own id are left out.
    A repeated row counts each time, as a candidate and as a query.  Other
    columns are ignored whatever their names; no rows give no result.  Scores
    that exceed 64 bits wrap around.
    """
    spark, names = df.sparkSession, "query_id long, rank int, vec_id long, score long"
    rows = scaled_vectors(df, id_column, vector_column, query, scale)
    common = rows.groupBy(F.size("code").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], names)
    width, total = common
    rows = rows.where(F.size("code") == width)
    picked = rows.select("id", "code").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    sample_ids, sample = picked["id"].to_numpy(), _matrix(picked["code"].combine_chunks(), width)
    pivots = choose_pivots(sample.astype(float), PIVOTS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest pivot and the distance to it."""
        for batch in batches:
            apart = distances(_matrix(batch.column("code"), width).astype(float), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(apart.argmin(1), pa.int32()),
                                              pa.array(apart.min(1), pa.float64())],
                                             [*batch.schema.names, "near", "apart"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups of neighbouring vectors, and those of them that are queries with their first limits."""
        block, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, len(batch), GROUP):
                part, place = batch.slice(start, GROUP), place + 1
                ids, codes = part.column("id").to_numpy(), _matrix(part.column("code"), width)
                apart = distances(codes.astype(float), pivots)
                asked = np.flatnonzero(part.column("asked").to_numpy(zero_copy_only=False))
                kind = number_kind(codes, sample)
                scores = codes[asked].astype(kind) @ sample.astype(kind).T
                others = ids[asked][:, None] != sample_ids
                lowest = np.iinfo(np.int64).min
                limit = np.full(len(asked), lowest)
                if sample.shape[0] > k:
                    scores = np.where(others, scores.astype(np.int64), lowest)
                    limit = np.partition(scores, -k, axis=1)[:, -k]
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "first": (block << 32) + place * GROUP, "norm": float(np.square(codes.astype(float)).sum(1).max()), **dict(zip(
                        ("ids", "codes", "low", "high", "query_ids", "queries", "limits"),
                        _packed(ids, codes, apart.min(0), apart.max(0), ids[asked], codes[asked], limit)))}])

    cores = spark.sparkContext.defaultParallelism
    parts = max(-(-total // BLOCK), min(4 * cores, -(-total // GROUP)))
    table = run_folder(spark, "vectors")
    (rows.mapInArrow(place, "id long, asked boolean, code array<long>, near int, apart double")
     .repartitionByRange(parts, "near", "apart", "id").sortWithinPartitions("near", "apart", "id")
     .mapInArrow(pack, "block long, first long, norm double, ids binary, codes binary, low binary, high binary, "
                       "query_ids binary, queries binary, limits binary").write.parquet(table))
    packed = spark.read.parquet(table)
    last, asked = packed.agg(F.max("block"), F.sum(F.length("query_ids")) / 8).first()
    tiles = max(1, int(-(-asked // BLOCK)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        """One block of candidates against one tile of queries."""
        vector = lambda value, kind=np.int64: np.frombuffer(value, kind)
        groups = [{"ids": vector(g["ids"]), "codes": vector(g["codes"]).reshape(-1, width), "norm": g["norm"],
                   "low": vector(g["low"], float), "high": vector(g["high"], float)} for g in left.to_pylist()]
        sets = right.to_pylist()
        own, codes, limit = (np.concatenate([vector(s[c]) for s in sets] or [np.zeros(0, np.int64)])
                             for c in ("query_ids", "queries", "limits"))
        # Numbers tell repeated query rows apart.
        number = np.concatenate([s["first"] + np.arange(len(s["query_ids"]) // 8) for s in sets]
                                or [np.zeros(0, np.int64)])
        found = search_block(codes.reshape(-1, width), own, limit, pivots, groups, k) if groups and len(own) \
            else (np.zeros(0, np.int64),) * 3
        return pa.table({"number": number[found[0]], "query_id": own[found[0]], "vec_id": found[2], "score": found[1]})

    ways = min((last + 1) * tiles, 1 << 14)
    candidates = packed.select("block", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)).cast("array<long>")).alias("tile"),
                               "norm", "ids", "codes", "low", "high").repartition(ways, "block", "tile")
    queries = packed.where(F.length("query_ids") > 0).select(
        F.explode(F.sequence(F.lit(0), F.lit(last)).cast("array<long>")).alias("block"), (F.col("block") % tiles).alias("tile"),
        "first", "query_ids", "queries", "limits").repartition(ways, "block", "tile")
    found = candidates.groupBy("block", "tile").cogroup(queries.groupBy("block", "tile")) \
        .applyInArrow(search, "number long, query_id long, vec_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding under ``root``."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(embeddings, F.col("vec_id") % 20 == 0)
