"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respira.session import new_output_dir


def _stored(spark: SparkSession, edges: DataFrame) -> DataFrame:
    folder = new_output_dir(spark, "edges")
    edges.distinct().write.parquet(folder)
    return spark.read.parquet(folder)


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Join the neighbours of every node (only the larger, or only the smaller ones) to the least one."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger_only:
        both = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    joined = joined.where("v > u") if larger_only else joined.unionByName(least.select("u", F.col("u").alias("v"), "m"))
    return joined.where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for the nodes of the links ``a``, ``b``.

    A least node itself has no row. Each round hangs a node's larger neighbours, then its smaller ones, on the least; stars remain after
    a number of rounds that grows with the logarithm of the nodes. Every round is written to the shared
    folder.
    """
    edges = _stored(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while True:
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
        edges = _stored(spark, _hook(_stored(spark, _hook(edges, True)), False))
