"""k-means hotspots of posting coordinates.

Spark ML's k-means (k-means|| seeding) gives starting centres; Lloyd
iterations are then run as DataFrame passes until the centres stop moving,
so the result satisfies the k-means fixed point exactly: every point is
assigned to its nearest centre and every centre is the mean of its points.
Each pass assigns points with one projection (the k centres are literals,
so nothing is joined or broadcast beyond k pairs of numbers) and reduces
them with one partial aggregation; only k rows come back to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTERS = "cluster_id int, center_lat double, center_lon double, points long"


def _assign(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    dists = [(F.col("lat") - F.lit(a)) ** 2 + (F.col("lon") - F.lit(b)) ** 2 for a, b in centres]
    nearest = F.array_position(F.array(*dists), F.least(*dists)) - 1 if len(dists) > 1 \
        else F.lit(1) - 1
    return points.withColumn("cluster_id", nearest.cast("int")) \
        .withColumn("_dist", F.least(*dists) if len(dists) > 1 else dists[0])


def kmeans_hotspots(points: DataFrame, k: int = 8, seed: int = 1, max_iter: int = 100,
                    tol: float = 1e-9) -> DataFrame:
    """``k`` clusters of (lat, lon) points: cluster_id, center_lat, center_lon, points.

    Fewer distinct points than ``k`` give as many clusters. If the centres still move
    after ``max_iter`` passes, an error says so; no unsettled result is returned.
    """
    spark = points.sparkSession
    pts = points.select(F.col("lat").cast("double"), F.col("lon").cast("double")).checkpoint()
    k = min(k, pts.distinct().limit(k).count())
    if k == 0:
        return spark.createDataFrame([], CLUSTERS)
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=20).fit(vec)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]

    def summarise(cs):
        return _assign(pts, cs).groupBy("cluster_id").agg(
            F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
            F.count(F.lit(1)).alias("n")).collect()

    stats = None
    for _ in range(max_iter):
        rows = summarise(centres)
        found = {r["cluster_id"]: r for r in rows}
        new = []
        for i in range(len(centres)):
            r = found.get(i)
            new.append((r["lat"], r["lon"]) if r else centres[i])
        missing = [i for i in range(len(centres)) if i not in found]
        while len(new) < k:
            missing.append(len(new))
            new.append(new[-1])
        if missing:
            # Re-seed empty clusters with the points farthest from their centres.
            assigned = _assign(pts, centres)
            far = (assigned.groupBy("lat", "lon").agg(F.max("_dist").alias("d"))
                   .orderBy(F.desc("d"), "lat", "lon").limit(len(missing)).collect())
            for i, r in zip(missing, far):
                new[i] = (r["lat"], r["lon"])
            centres, stats = new, None
            continue
        shift = max(abs(a - c) + abs(b - d) for (a, b), (c, d) in zip(new, centres))
        centres, stats = new, rows
        if shift <= tol:
            break
    else:
        raise RuntimeError(f"the centres still move after {max_iter} passes; allow more with max_iter")
    if stats is None or len(stats) < len(centres):
        stats = summarise(centres)
    out = [(int(r["cluster_id"]), float(r["lat"]), float(r["lon"]), int(r["n"]))
           for r in sorted(stats or [], key=lambda r: r["cluster_id"])]
    return spark.createDataFrame(out, CLUSTERS)
