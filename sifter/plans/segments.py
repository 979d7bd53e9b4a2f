"""Groups of loyalty customers by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.operators.metrics import global_rank
from sifter.operators.relational import attach_scalars, materialize

SEGMENTS = 5
SEED = 7
MEASURES = ("recency", "frequency", "value")


def _measures(customers: DataFrame, now: Column) -> DataFrame:
    """Buyers with their three measures, each with mean 0 and deviation 1 (0 if it does not vary)."""
    buyers = customers.where("transactions > 0").select(
        "customer_id", "transactions", "revenue", "last_sale_ts",
        (F.unix_micros(now) - F.unix_micros("last_sale_ts")).cast("double").alias("recency"),
        F.log(F.col("transactions").cast("double")).alias("frequency"),
        F.log(F.col("revenue").cast("double")).alias("value"),
    )
    buyers = materialize(buyers)
    spread = buyers.agg(
        *(F.avg(m).alias(f"{m}_mean") for m in MEASURES), *(F.stddev_pop(m).alias(f"{m}_dev") for m in MEASURES),
        *((F.max(m) > F.min(m)).alias(f"{m}_varies") for m in MEASURES),
    )
    scaled = lambda m: F.when(F.col(f"{m}_varies"), (F.col(m) - F.col(f"{m}_mean")) / F.col(f"{m}_dev")).otherwise(0.0)
    return attach_scalars(buyers, spread).select(
        "customer_id", "transactions", "revenue", "last_sale_ts", F.array(*map(scaled, MEASURES)).alias("measures")
    )


def squared_error(grouped: DataFrame, group: str) -> DataFrame:
    """One row: the summed squared distance of all ``measures`` from the mean of their group."""
    parts = [F.col("measures")[i] for i in range(len(MEASURES))]
    per_group = grouped.groupBy(group).agg(*(F.var_pop(p).alias(f"v{i}") for i, p in enumerate(parts)), F.count("*").alias("n"))
    return per_group.agg(F.coalesce(F.sum(F.col("n") * (F.col("v0") + F.col("v1") + F.col("v2"))), F.lit(0.0)).alias("error"))


def segment_customers(customers: DataFrame, now: Column, segments: int = SEGMENTS) -> DataFrame:
    """Customers with sales in up to ``segments`` k-means groups, learned from all of them.

    ``customers`` has one row per customer with ``transactions``, ``revenue`` and ``last_sale_ts``.
    Segment 1 has the greatest mean revenue. Customers with equal measures share a segment, so there
    are fewer segments if there are fewer different customers. Besides the figures each row has its
    ``measures``, from which ``squared_error`` tells how tight the segments are.
    """
    buyers = materialize(_measures(customers, now).withColumn("features", array_to_vector("measures")))
    if buyers.isEmpty():
        return buyers.drop("features").withColumn("segment", F.lit(None).cast("int"))
    model = KMeans(k=segments, seed=SEED, maxIter=200, tol=1e-6, predictionCol="cluster").fit(buyers)
    grouped = materialize(model.transform(buyers).drop("features"))
    # At most ``segments`` rows, so their order is found in one small array.
    means = grouped.groupBy("cluster").agg(F.avg("revenue").alias("mean"))
    ranked = means.agg(F.sort_array(F.collect_list(F.struct("mean", "cluster")), asc=False)["cluster"].alias("order"))
    place = F.array_position("order", F.col("cluster")).cast("int")
    return attach_scalars(grouped, ranked).withColumn("segment", place).drop("order", "cluster")


def revenue_split(segmented: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """The same customers in equal parts by revenue, greatest first, as ``part``: what segments are measured against."""
    line = segmented.withColumn("_line", F.struct("revenue", "customer_id"))
    placed = attach_scalars(global_rank(line, "_line", "_place"), segmented.agg(F.count("*").alias("_all")))
    return placed.withColumn("part", F.floor((F.col("_place") - 1) * segments / F.col("_all"))).drop("_line", "_place", "_all")


def segment_errors(segmented: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """One row: the ``error`` of the segments beside the ``plain_error`` of a split by revenue alone."""
    plain = squared_error(revenue_split(segmented, segments), "part").withColumnRenamed("error", "plain_error")
    return attach_scalars(squared_error(segmented, "segment"), plain)
