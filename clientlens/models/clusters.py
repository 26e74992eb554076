"""Behavioral segmentation using k-means on each client's revenue share by product."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientlens.functions.numbers import safe_divide, to_cents
from clientlens.operators.joins import broadcast_if_small, look_up
from clientlens.operators.periods import filter_last_months
from clientlens.operators.products import get_holdings
from clientlens.operators.ranking import with_row_index
from clientlens.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

MAX_ITERATIONS = 300


def compute_product_mixes(revenue: DataFrame, months: int) -> DataFrame:
    """Compute each client's ``mix``: feature index (``axis``) and revenue ``share`` per product."""
    recent_holdings = filter_last_months(
        get_holdings(revenue).filter(F.col("revenue") > 0), months
    )
    amounts = checkpoint_dataframe(
        recent_holdings.groupBy("client_id", "product_id").agg(
            F.sum(to_cents("revenue")).alias("cents")
        )
    )
    product_indices = with_row_index(
        amounts.select("product_id").distinct(), ["product_id"]
    ).select(
        "product_id",
        F.col("rows_before").cast("int").alias("axis"),
        F.col("rows_total").cast("int").alias("axes"),
    )
    share = safe_divide("cents", F.sum("cents").over(Window.partitionBy("client_id")))
    return (
        look_up(amounts, broadcast_if_small(product_indices), ["product_id"])
        .withColumn("share", share)
        .groupBy("client_id", "axes")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "share"))).alias("mix"))
    )


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector via a JSON round trip, which keeps execution in the JVM."""
    fields = {"type": F.lit(0), "size": size, "indices": indices, "values": values}
    vector = F.struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute each client's squared distance to its cluster centroid without densifying its mix."""
    shares = assignments.select("client_id", "cluster_id", F.inline("mix"))
    cluster_sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("members"))
    mean = F.col("mean")
    centroids = (
        shares.groupBy("cluster_id", "axis")
        .agg(F.sum("share").alias("shares"))
        .join(cluster_sizes, "cluster_id")
        .select("cluster_id", "axis", safe_divide("shares", "members").alias("mean"))
        .withColumn("length", F.sum(mean**2).over(Window.partitionBy("cluster_id")))
    )
    held_sq_distance = F.sum((F.col("share") - mean) ** 2)
    unheld_sq_distance = F.greatest(F.first("length") - F.sum(mean**2), F.lit(0.0))
    return (
        look_up(shares, broadcast_if_small(centroids), ["cluster_id", "axis"])
        .groupBy("client_id")
        .agg(
            F.count("*").cast("int").alias("product_count"),
            F.first("cluster_id").alias("cluster_id"),
            (held_sq_distance + unheld_sq_distance).alias("squared_distance"),
        )
    )


def _fill_empty_clusters(assignments: DataFrame, clusters: int) -> DataFrame:
    """Fill each empty cluster with the mix farthest from its centroid in any multi-mix cluster."""
    used_ids = {
        row.cluster_id for row in assignments.select("cluster_id").distinct().collect()
    }
    for empty_id in sorted(set(range(clusters)) - used_ids):
        multi_mix_flags = assignments.groupBy("cluster_id").agg(
            (F.min("mix") != F.max("mix")).alias("mixed")
        )
        candidates = assignments.join(
            multi_mix_flags.filter("mixed"), "cluster_id", "left_semi"
        )
        distances = _with_centroid_distances(candidates).join(
            candidates.select("client_id", "mix"), "client_id"
        )
        farthest = checkpoint_dataframe(
            distances.orderBy(F.desc("squared_distance"), "client_id").limit(1)
        )
        if farthest.isEmpty():
            break
        new_cluster_id = F.when(
            F.col("mix") == farthest.select("mix").scalar(), empty_id
        )
        assignments = checkpoint_dataframe(
            assignments.withColumn(
                "cluster_id", F.coalesce(new_cluster_id, "cluster_id")
            )
        )
    return assignments


def behavioral_clusters(
    revenue: DataFrame, seed: int, clusters: int = 6, months: int = 12
) -> DataFrame:
    """Return the cluster and squared centroid distance per client with recent positive revenue."""
    features = sparse_vector(F.col("axes"), F.col("mix.axis"), F.col("mix.share"))
    mixes = checkpoint_dataframe(
        compute_product_mixes(revenue, months).withColumn("features", features)
    )
    if mixes.isEmpty():
        return _with_centroid_distances(mixes.withColumn("cluster_id", F.lit(0)))
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="cluster_id"
    )
    model = kmeans.fit(mixes)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning("the clusters were still moving after %d passes", MAX_ITERATIONS)
    assignments = model.transform(mixes).select("client_id", "mix", "cluster_id")
    return _with_centroid_distances(
        _fill_empty_clusters(checkpoint_dataframe(assignments), clusters)
    )
