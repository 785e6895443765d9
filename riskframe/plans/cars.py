"""Unsupervised learning on car characteristics: correlations, PCA, clustering, neighbours.

Rows stay on the executors.  Every fit reads them through aggregates whose
size depends only on the number of features ``p`` and clusters ``k``: the
``p x p`` moment matrix for PCA, per-cluster sums for Lloyd and EM steps,
per-unit sums for the self-organising map.  Those small results are solved on
the driver and sent back as literal Column expressions (distances, argmins),
so assignment stays inside whole-stage code generation.  The exact
nearest-neighbour search avoids an all-pairs join: it blocks cars on their
first principal component and searches only the blocks that can contain a
closer car (see :func:`neighbour_graph_of`).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.plans.glm import CAR_FEATURES, car_features
from riskframe.sources import read_table

PEARSON_COLUMNS = ["weight", "max_power", "cubic_capacity", "max_torque", "max_engine_speed",
                   "seconds_to_100", "top_speed"]


# --- correlations ------------------------------------------------------------------------

def pearson_matrix_of(df: DataFrame, columns: Sequence[str] = PEARSON_COLUMNS) -> DataFrame:
    """Pearson correlation and pair count for every ordered pair, in one aggregate."""
    aggs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs.append(F.count_if(both).alias(f"n_{i}_{j}"))
            aggs.append(F.corr(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"r_{i}_{j}"))
    wide = df.agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.col(f"n_{i}_{j}").cast("long").alias("n"),
                 F.when(~F.isnan(F.col(f"r_{i}_{j}")), F.col(f"r_{i}_{j}")).alias("r"))
        for i, a in enumerate(columns) for j, b in enumerate(columns)]))
    return wide.select(pairs.alias("p")).select("p.a", "p.b", "p.n", "p.r")


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    return pearson_matrix_of(read_table(spark, root, "car_specs"))


# --- standardised rows and PCA -----------------------------------------------------------

def standardized_of(cars: DataFrame, features: Sequence[str] = CAR_FEATURES) -> DataFrame:
    """car_id and the features centred and divided by their population deviation."""
    feats = car_features(cars)
    st = feats.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)],
                   *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(features)])
    j = feats.crossJoin(F.broadcast(st))
    return j.select("car_id", *[((F.col(c) - F.col(f"_m{i}")) / F.col(f"_s{i}")).alias(c)
                                for i, c in enumerate(features)])


def standardized_cars(spark: SparkSession, root: str) -> DataFrame:
    return standardized_of(read_table(spark, root, "car_specs"))


def moment_matrix(rows: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, int]:
    """``X'X / n`` of the given columns and ``n``, from one aggregate."""
    p = len(features)
    aggs = [F.avg(F.col(a) * F.col(b)).alias(f"m{i}_{j}")
            for i, a in enumerate(features) for j, b in enumerate(features) if j >= i]
    r = rows.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    m = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            m[i, j] = m[j, i] = r[f"m{i}_{j}"]
    return m, int(r["n"])


def principal_axes(rows: DataFrame, features: Sequence[str] = CAR_FEATURES):
    """Eigenvalues (descending) and loadings (columns), each loading's largest entry positive."""
    corr, _ = moment_matrix(rows, features)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        k = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[k, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def score_columns(vecs: np.ndarray, features: Sequence[str]) -> list[Column]:
    out = []
    for j in range(vecs.shape[1]):
        expr = F.lit(0.0)
        for i, f in enumerate(features):
            expr = expr + F.lit(float(vecs[i, j])) * F.col(f)
        out.append(expr)
    return out


def car_pca_of(rows: DataFrame, features: Sequence[str] = CAR_FEATURES) -> DataFrame:
    spark = rows.sparkSession
    vals, vecs = principal_axes(rows, features)
    total = float(np.sum(vals))
    small = [("loading", None, j + 1, f, float(vecs[i, j]))
             for j in range(len(features)) for i, f in enumerate(features)]
    small += [("variance", None, j + 1, None, float(vals[j] / total)) for j in range(len(features))]
    schema = "kind string, car_id bigint, component int, feature string, value double"
    fixed = spark.createDataFrame(small, schema)
    scores = rows.select("car_id", F.posexplode(F.array(*score_columns(vecs, features))))
    scores = scores.select(F.lit("score").alias("kind"), "car_id",
                           (F.col("pos") + 1).cast("int").alias("component"),
                           F.lit(None).cast("string").alias("feature"), F.col("col").alias("value"))
    return fixed.unionByName(scores)


def car_pca(spark: SparkSession, root: str) -> DataFrame:
    return car_pca_of(standardized_cars(spark, root))


def reconstruction_error_of(rows: DataFrame, features: Sequence[str] = CAR_FEATURES) -> DataFrame:
    """``sqrt(sum of squared residuals / n)`` after keeping the first q components.

    With orthonormal loadings the residual of rank q is the sum of the squared
    scores of the components after q, so one aggregate of squared scores
    gives every q.
    """
    spark = rows.sparkSession
    _, vecs = principal_axes(rows, features)
    sq = rows.agg(F.count(F.lit(1)).alias("n"),
                  *[F.sum(s * s).alias(f"s{j}")
                    for j, s in enumerate(score_columns(vecs, features))]).first()
    p = len(features)
    ss = [float(sq[f"s{j}"]) for j in range(p)]
    data = [(q, float(np.sqrt(sum(ss[q:]) / sq["n"]))) for q in range(p + 1)]
    return spark.createDataFrame(data, "q int, error double")


def reconstruction_error(spark: SparkSession, root: str) -> DataFrame:
    return reconstruction_error_of(standardized_cars(spark, root))


# --- k-means -----------------------------------------------------------------------------

def squared_distance(centre: Sequence[float], features: Sequence[str]) -> Column:
    expr = F.lit(0.0)
    for c, f in zip(centre, features):
        expr = expr + (F.col(f) - F.lit(float(c))) ** 2
    return expr


def nearest(centres: np.ndarray, features: Sequence[str]) -> tuple[Column, Column]:
    """(index of the nearest centre, its squared distance); ties to the lower index."""
    d = F.array(*[F.struct(squared_distance(c, features).alias("d"), F.lit(i).alias("i"))
                  for i, c in enumerate(centres)])
    best = F.array_min(d)
    return best["i"].cast("int"), best["d"]


def centre_sums(rows: DataFrame, centres: np.ndarray, features: Sequence[str]):
    """Counts, feature sums and squared distances per nearest centre (ties to the lower index).

    One pass: each partition assigns its rows in NumPy and returns a
    ``k x (p + 2)`` block of sums, which the driver adds up.  Nothing else
    leaves the executors, whatever the row count.
    """
    from riskframe.operators.newton import partition_sums
    k, p = centres.shape

    def fn(cols):
        x = np.column_stack([cols[f] for f in features])
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        idx = np.argmin(d, axis=1)
        out = np.zeros((k, p + 2))
        np.add.at(out[:, 0], idx, 1.0)
        np.add.at(out[:, 1], idx, d[np.arange(len(idx)), idx])
        for i in range(p):
            np.add.at(out[:, 2 + i], idx, x[:, i])
        return out.ravel()

    v = partition_sums(rows, list(features), fn, k * (p + 2)).reshape(k, p + 2)
    return v[:, 0], v[:, 2:], v[:, 1]


def lloyd(rows: DataFrame, centres: np.ndarray, features: Sequence[str],
          max_iter: int = 300) -> tuple[np.ndarray, float]:
    """Lloyd's iteration from given centres until the centres stop moving.

    Each step is one distributed pass of per-cluster sums; a centre without
    cars keeps its place.  Returns the centres and the within-cluster sum of
    squares.
    """
    centres = np.array(centres, dtype=float)
    wss = None
    for _ in range(max_iter):
        n, sums, d = centre_sums(rows, centres, features)
        wss = float(d.sum())
        new = np.where((n > 0)[:, None], sums / np.where(n > 0, n, 1.0)[:, None], centres)
        if np.array_equal(new, centres):
            break
        centres = new
    return centres, wss


def seeded_kmeans(rows: DataFrame, k: int, seed: int, features: Sequence[str] = CAR_FEATURES):
    """MLlib k-means|| start and iterations, finished with exact Lloyd steps."""
    vec = VectorAssembler(inputCols=list(features), outputCol="_x").transform(rows)
    model = KMeans(k=k, seed=seed, featuresCol="_x", maxIter=100, tol=0.0).fit(vec)
    start = np.array([c for c in model.clusterCenters()])
    return lloyd(rows, start, features)


def best_kmeans(rows: DataFrame, k: int = 4, seeds: Sequence[int] = range(5),
                features: Sequence[str] = CAR_FEATURES):
    best = None
    for s in seeds:
        centres, wss = seeded_kmeans(rows, k, s, features)
        if best is None or wss < best[1] - 1e-12:
            best = (centres, wss)
    return best


def car_kmeans_job(rows: DataFrame, out_dir: str | None = None, k: int = 4) -> DataFrame:
    rows = rows.persist()
    centres, _ = best_kmeans(rows, k, seeds=range(3))
    idx, dist = nearest(centres, CAR_FEATURES)
    assigned = rows.select("car_id", idx.alias("cluster"), dist.alias("_d"))
    if out_dir:
        spark = rows.sparkSession
        table = spark.createDataFrame(
            [(i, *[float(v) for v in c]) for i, c in enumerate(centres)],
            "cluster int, " + ", ".join(f"{f} double" for f in CAR_FEATURES))
        sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                                F.sum("_d").alias("wss"))
        table.join(sizes, "cluster", "left").write.mode("overwrite").parquet(f"{out_dir}/centres")
    return assigned.select("car_id", "cluster")


def car_kmeans(spark: SparkSession, root: str) -> DataFrame:
    from riskframe.session import run_folder
    return car_kmeans_job(standardized_cars(spark, root), run_folder(spark, "car-kmeans"))


def kmeans_path_of(rows: DataFrame, k_max: int = 10, seed: int = 0,
                   features: Sequence[str] = CAR_FEATURES) -> DataFrame:
    """Within-cluster sums of squares for k = 1..k_max, each run warm-started."""
    rows = rows.persist()
    mean = np.array(rows.agg(*[F.avg(f) for f in features]).first(), dtype=float)
    wss1 = float(rows.agg(F.sum(squared_distance(mean, features))).first()[0])
    out = [(1, wss1)]
    centres, wss = seeded_kmeans(rows, 2, seed, features)
    out.append((2, wss))
    for k in range(3, k_max + 1):
        centres, wss = lloyd(rows, np.vstack([centres, mean]), features)
        out.append((k, wss))
    return rows.sparkSession.createDataFrame(out, "k int, wss double")


def kmeans_path(spark: SparkSession, root: str) -> DataFrame:
    return kmeans_path_of(standardized_cars(spark, root))


# --- k-medoids ---------------------------------------------------------------------------

def l1_distance(point: Sequence[float], features: Sequence[str], prefix: str = "") -> Column:
    expr = F.lit(0.0)
    for c, f in zip(point, features):
        expr = expr + F.abs(F.col(prefix + f) - F.lit(float(c)))
    return expr


def assign_medoids(rows: DataFrame, medoids: list[tuple[int, np.ndarray]],
                   features: Sequence[str]) -> DataFrame:
    """Nearest medoid by L1 distance, ties to the smaller medoid id."""
    d = F.array(*[F.struct(l1_distance(x, features).alias("d"), F.lit(mid).alias("m"))
                  for mid, x in medoids])
    best = F.array_min(d)
    return rows.withColumn("medoid_id", best["m"].cast("long")).withColumn("_d", best["d"])


def kmedoids_of(rows: DataFrame, k: int = 4, candidates: int = 64, max_iter: int = 30,
                features: Sequence[str] = CAR_FEATURES) -> DataFrame:
    """Alternating k-medoids under L1 distance.

    Start from the cars nearest to the best k-means centres.  Each round
    assigns every car to its nearest medoid, then in each cluster evaluates
    the ``candidates`` cars closest to the cluster's coordinate-wise median
    (plus the current medoid) and keeps the one with the least total L1
    distance to the cluster.  Candidate costs are one aggregate of an
    equi-join on the cluster, so each car meets at most ``candidates``
    others, never the whole cluster.
    """
    rows = rows.persist()
    centres, _ = best_kmeans(rows, k, seeds=range(3), features=features)
    start = []
    for c in centres:
        r = rows.select("car_id", *features, squared_distance(c, features).alias("_d")) \
            .orderBy("_d", "car_id").first()
        start.append((int(r["car_id"]), np.array([r[f] for f in features], dtype=float)))
    medoids = start
    for _ in range(max_iter):
        assigned = assign_medoids(rows, medoids, features)
        med = assigned.groupBy("medoid_id").agg(
            *[F.percentile_approx(f, 0.5, 10000).alias(f) for f in features]).collect()
        cand = None
        for m in med:
            centre = [m[f] for f in features]
            near = assigned.filter(F.col("medoid_id") == m["medoid_id"]) \
                .select("medoid_id", "car_id", *features,
                        l1_distance(centre, features).alias("_c")) \
                .orderBy("_c", "car_id").limit(candidates).drop("_c")
            cand = near if cand is None else cand.unionByName(near)
        current = [(mid, int(mid), *[float(v) for v in x]) for mid, x in medoids]
        cur = rows.sparkSession.createDataFrame(
            current, "medoid_id long, car_id long, " + ", ".join(f"{f} double" for f in features))
        cand = cand.unionByName(cur).distinct()
        c = cand.select(F.col("medoid_id"), F.col("car_id").alias("cand_id"),
                        *[F.col(f).alias(f"c_{f}") for f in features])
        cost = assigned.select("medoid_id", *features).join(F.broadcast(c), "medoid_id") \
            .select("medoid_id", "cand_id", *[f"c_{f}" for f in features],
                    sum((F.abs(F.col(f) - F.col(f"c_{f}")) for f in features), F.lit(0.0))
                    .alias("_d")) \
            .groupBy("medoid_id", "cand_id", *[f"c_{f}" for f in features]) \
            .agg(F.sum("_d").alias("cost"))
        best = cost.groupBy("medoid_id").agg(
            F.min(F.struct("cost", "cand_id", *[f"c_{f}" for f in features])).alias("b")).collect()
        new = sorted((int(b["b"]["cand_id"]), np.array([b["b"][f"c_{f}"] for f in features]))
                     for b in best)
        if [m for m, _ in new] == sorted(m for m, _ in medoids):
            break
        medoids = new
    medoids = sorted(medoids, key=lambda t: t[0])
    assigned = assign_medoids(rows, medoids, features)
    label = F.create_map(*[x for i, (mid, _) in enumerate(medoids) for x in (F.lit(mid), F.lit(i))])
    return assigned.select("car_id", label[F.col("medoid_id")].cast("int").alias("cluster"),
                           "medoid_id")


def kmedoids(spark: SparkSession, root: str) -> DataFrame:
    return kmedoids_of(standardized_cars(spark, root))


# --- Gaussian mixture --------------------------------------------------------------------

def gaussian_mixture_of(rows: DataFrame, k: int = 4, max_iter: int = 100, tol: float = 1e-7,
                        features: Sequence[str] = CAR_FEATURES) -> DataFrame:
    """Diagonal-covariance Gaussian mixture by EM, started from the best k-means fit.

    The E step is a Column expression (log densities, log-sum-exp); the M step
    is one aggregate of responsibility-weighted first and second moments.
    """
    rows = rows.persist()
    p = len(features)
    means, _ = best_kmeans(rows, k, seeds=range(3), features=features)
    var = np.ones((k, p))
    weights = np.full(k, 1.0 / k)
    floor = 1e-6
    prev = -np.inf

    def log_terms():
        terms = []
        for j in range(k):
            expr = F.lit(float(np.log(weights[j]) - 0.5 * np.sum(np.log(2 * np.pi * var[j]))))
            for i, f in enumerate(features):
                expr = expr - (F.col(f) - F.lit(float(means[j, i]))) ** 2 / F.lit(float(2 * var[j, i]))
            terms.append(expr)
        return terms

    def responsibilities():
        lt = log_terms()
        top = F.greatest(*lt) if k > 1 else lt[0]
        lse = top + F.ln(sum((F.exp(t - top) for t in lt), F.lit(0.0)))
        return [F.exp(t - lse) for t in lt], lse

    from riskframe.operators.newton import partition_sums

    def em_sums(cols):
        x = np.column_stack([cols[f] for f in features])
        lt = (np.log(weights)[None, :] - 0.5 * np.log(2 * np.pi * var).sum(1)[None, :]
              - (((x[:, None, :] - means[None, :, :]) ** 2) / (2 * var[None, :, :])).sum(-1))
        top = lt.max(1, keepdims=True)
        lse = top[:, 0] + np.log(np.exp(lt - top).sum(1))
        r = np.exp(lt - lse[:, None])
        return np.concatenate([[lse.sum(), len(x)], r.sum(0), (r.T @ x).ravel(),
                               (r.T @ (x * x)).ravel()])

    for _ in range(max_iter):
        v = partition_sums(rows, list(features), em_sums, 2 + k + 2 * k * p)
        ll, n = v[0], v[1]
        w = np.maximum(v[2:2 + k], 1e-12)
        s1 = v[2 + k:2 + k + k * p].reshape(k, p)
        s2 = v[2 + k + k * p:].reshape(k, p)
        weights = w / n
        means = s1 / w[:, None]
        var = np.maximum(s2 / w[:, None] - means ** 2, floor)
        if abs(ll - prev) <= tol * max(1.0, abs(ll)):
            break
        prev = ll
    resp, _ = responsibilities()
    final = rows.select("car_id", *[r_.alias(f"_r{j}") for j, r_ in enumerate(resp)])
    probs = F.array(*[F.struct(F.col(f"_r{j}").alias("p"), F.lit(-j).alias("neg"))
                      for j in range(k)])
    best = F.array_max(probs)
    return final.select("car_id", (-best["neg"]).cast("int").alias("cluster"),
                        best["p"].alias("probability"))


def gaussian_mixture(spark: SparkSession, root: str) -> DataFrame:
    return gaussian_mixture_of(standardized_cars(spark, root))


# --- self-organising map -----------------------------------------------------------------

def self_organising_map_of(rows: DataFrame, xdim: int = 2, ydim: int = 10, epochs: int = 30,
                           seed: int = 0, features: Sequence[str] = CAR_FEATURES) -> DataFrame:
    """Batch SOM: each epoch sums rows per best-matching unit, then smooths over the grid.

    The codebook starts on the plane of the first two principal components;
    the Gaussian neighbourhood radius shrinks linearly from half the grid
    diagonal to a third of a unit.
    """
    rows = rows.persist()
    vals, vecs = principal_axes(rows, features)
    grid = np.array([(x, y) for y in range(ydim) for x in range(xdim)], dtype=float)
    gx = (grid[:, 0] - (xdim - 1) / 2) / max(xdim - 1, 1)
    gy = (grid[:, 1] - (ydim - 1) / 2) / max(ydim - 1, 1)
    codebook = (np.outer(gy * 2 * np.sqrt(vals[0]), vecs[:, 0])
                + np.outer(gx * 2 * np.sqrt(vals[1]), vecs[:, 1]))
    d2 = ((grid[:, None, :] - grid[None, :, :]) ** 2).sum(-1)
    r0, r1 = max(np.sqrt(xdim ** 2 + ydim ** 2) / 2, 1.0), 1.0 / 3.0
    units = len(grid)
    for e in range(epochs):
        radius = r0 + (r1 - r0) * e / max(epochs - 1, 1)
        n, s, _ = centre_sums(rows, codebook, features)
        h = np.exp(-d2 / (2 * radius ** 2))
        den = h @ n
        new = (h @ s) / np.where(den > 0, den, 1.0)[:, None]
        codebook = np.where((den > 0)[:, None], new, codebook)
    idx, dist = nearest(codebook, features)
    assigned = rows.select("car_id", idx.alias("unit"), F.sqrt(dist).alias("distance"))
    counts = assigned.groupBy("unit").agg(F.count(F.lit(1)).alias("unit_count"))
    xy = rows.sparkSession.createDataFrame(
        [(u, int(grid[u, 0]), int(grid[u, 1])) for u in range(units)], "unit int, x int, y int")
    return assigned.join(F.broadcast(counts), "unit").join(F.broadcast(xy), "unit") \
        .select("car_id", "unit", "x", "y", "distance", "unit_count")


def self_organising_map(spark: SparkSession, root: str) -> DataFrame:
    return self_organising_map_of(standardized_cars(spark, root))


# --- exact nearest neighbours ------------------------------------------------------------

def _distance(features: Sequence[str]) -> Column:
    return F.sqrt(sum(((F.col(f"q_{f}") - F.col(f"d_{f}")) ** 2 for f in features), F.lit(0.0)))


def neighbour_graph_of(rows: DataFrame, k: int = 15, block: int = 64,
                       features: Sequence[str] = CAR_FEATURES) -> DataFrame:
    """Exact k nearest neighbours (Euclidean) without an all-pairs join.

    Cars are cut into blocks of about ``block`` cars along their first
    principal component score ``u`` (block edges from approximate quantiles,
    located with a binary search by ``Bucketizer``).  Round one compares each
    car with the cars of its own and the two adjacent blocks, which bounds
    its k-th neighbour distance ``d``.  Since ``|u_i - u_j|`` never exceeds
    the distance between two cars, every true neighbour lies in a block that
    meets ``[u - d, u + d]``; round two searches exactly those blocks.  Ties
    in distance go to the smaller neighbour id.
    """
    spark = rows.sparkSession
    _, vecs = principal_axes(rows, features)
    u = score_columns(vecs, features)[0]
    base = rows.select("car_id", *features, u.alias("u")).persist()
    n = base.count()
    n_blocks = max(1, min(n // block, 100_000))
    probs = [i / n_blocks for i in range(1, n_blocks)]
    edges = sorted(set(base.approxQuantile("u", probs, 1e-4))) if probs else []
    # Bucketizer needs two blocks at least; any edge keeps the search exact.
    edges = edges or [0.0]
    splits = [-float("inf"), *edges, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="u", outputCol="_b").transform(base) \
        .withColumn("block", F.col("_b").cast("int")).drop("_b").persist()
    last = len(splits) - 2

    data = bucketed.select(F.col("block"), F.col("car_id").alias("neighbour_id"),
                           F.col("u").alias("d_u"), *[F.col(f).alias(f"d_{f}") for f in features])
    query = bucketed.select("car_id", "block", F.col("u").alias("q_u"),
                            *[F.col(f).alias(f"q_{f}") for f in features])

    def candidates(q: DataFrame) -> DataFrame:
        j = q.join(data, "block").filter(F.col("car_id") != F.col("neighbour_id"))
        return j.select("car_id", "neighbour_id", _distance(features).alias("distance"))

    def top(c: DataFrame) -> DataFrame:
        w = Window.partitionBy("car_id").orderBy("distance", "neighbour_id")
        return c.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)

    near = query.select("car_id", "q_u", *[f"q_{f}" for f in features],
                        F.explode(F.sequence(F.greatest(F.col("block") - 1, F.lit(0)),
                                             F.least(F.col("block") + 1, F.lit(last))))
                        .alias("block"))
    first = top(candidates(near)).persist()
    kk = min(k, max(n - 1, 0))
    bound = first.groupBy("car_id").agg(F.count(F.lit(1)).alias("_m"),
                                        F.max("distance").alias("_d"))
    q2 = query.join(bound, "car_id", "left").withColumn(
        "_d", F.when(F.col("_m") >= kk, F.col("_d")).otherwise(F.lit(float("inf"))))
    ends = q2.withColumn("_lo_u", F.col("q_u") - F.col("_d")) \
        .withColumn("_hi_u", F.col("q_u") + F.col("_d"))
    ends = Bucketizer(splits=splits, inputCol="_lo_u", outputCol="_lo").transform(ends)
    ends = Bucketizer(splits=splits, inputCol="_hi_u", outputCol="_hi").transform(ends)
    far = ends.select("car_id", "q_u", "_d", *[f"q_{f}" for f in features], "block",
                      F.col("_lo").cast("int").alias("_lo"), F.col("_hi").cast("int").alias("_hi"))
    far = far.select("car_id", "q_u", "_d", *[f"q_{f}" for f in features],
                     F.explode(F.filter(F.sequence("_lo", "_hi"),
                                        lambda b: F.abs(b - F.col("block")) > 1)).alias("block"))
    second = far.join(data, "block").filter(
        (F.col("car_id") != F.col("neighbour_id")) &
        (F.abs(F.col("q_u") - F.col("d_u")) <= F.col("_d"))) \
        .select("car_id", "neighbour_id", _distance(features).alias("distance"))
    both = first.select("car_id", "neighbour_id", "distance").unionByName(second)
    return top(both).select("car_id", "rank", "neighbour_id", "distance")


def neighbour_graph(spark: SparkSession, root: str) -> DataFrame:
    return neighbour_graph_of(standardized_cars(spark, root))


# --- reference SQL -----------------------------------------------------------------------

def _pearson_sql(columns: Sequence[str] = PEARSON_COLUMNS) -> str:
    parts = []
    for a in columns:
        for b in columns:
            parts.append(f"""
SELECT '{a}' AS a, '{b}' AS b,
       CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0
             AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN corr({a}, {b}) END AS r
FROM car_specs""")
    return "\nUNION ALL".join(parts)


PEARSON_MATRIX_SQL = _pearson_sql()

STANDARDIZED_SQL = """
feats AS (
  SELECT car_id, ln(weight / max_power) AS ln_weight_power,
         ln(max_power / cubic_capacity) AS ln_power_capacity, ln(max_torque) AS ln_torque,
         ln(max_engine_speed) AS ln_engine_speed, ln(cubic_capacity) AS ln_capacity
  FROM car_specs
),
ok AS (SELECT * FROM feats WHERE ln_weight_power IS NOT NULL AND ln_power_capacity IS NOT NULL
       AND ln_torque IS NOT NULL AND ln_engine_speed IS NOT NULL AND ln_capacity IS NOT NULL),
z AS (
  SELECT car_id,
    (ln_weight_power - avg(ln_weight_power) OVER ()) / stddev_pop(ln_weight_power) OVER () AS x1,
    (ln_power_capacity - avg(ln_power_capacity) OVER ()) / stddev_pop(ln_power_capacity) OVER () AS x2,
    (ln_torque - avg(ln_torque) OVER ()) / stddev_pop(ln_torque) OVER () AS x3,
    (ln_engine_speed - avg(ln_engine_speed) OVER ()) / stddev_pop(ln_engine_speed) OVER () AS x4,
    (ln_capacity - avg(ln_capacity) OVER ()) / stddev_pop(ln_capacity) OVER () AS x5
  FROM ok
)
"""

NEIGHBOUR_GRAPH_SQL = "WITH " + STANDARDIZED_SQL + """,
pairs AS (
  SELECT a.car_id, b.car_id AS neighbour_id,
         sqrt((a.x1 - b.x1) ^ 2 + (a.x2 - b.x2) ^ 2 + (a.x3 - b.x3) ^ 2 + (a.x4 - b.x4) ^ 2
              + (a.x5 - b.x5) ^ 2) AS distance
  FROM z a JOIN z b ON a.car_id <> b.car_id
),
ranked AS (
  SELECT car_id, CAST(row_number() OVER (PARTITION BY car_id ORDER BY distance, neighbour_id)
                      AS INTEGER) AS rank, neighbour_id, distance FROM pairs
)
SELECT * FROM ranked WHERE rank <= 15
"""
