"""Quantile sketches of listed weights: stored once a season, merged for any span of seasons without reading the roster facts again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch. Quantiles are off by about 0.7 % of the rows at this size, merged or not.
SKETCH_SIZE = 400


def weight_sketches(roster_fact: DataFrame, position_dim: DataFrame) -> DataFrame:
    """(position_name, year, n, sketch) of the listed weights; rows without a weight, a year or a known position don't count."""
    weights = roster_fact.filter(F.col("weight").isNotNull() & F.col("year").isNotNull()).select("position_id", "year", F.col("weight").cast("double"))
    return (weights.join(position_dim.select("position_id", "position_name"), "position_id").groupBy("position_name", "year")
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("weight", SKETCH_SIZE).alias("sketch")))


def span_quantiles(sketches: DataFrame, seasons: int) -> DataFrame:
    """(position_name, first_year, last_year, n, p50, p90) for each span of ``seasons`` years that ends in a season with weights."""
    ends = F.explode(F.sequence(F.col("year"), F.col("year") + seasons - 1))
    merged = (sketches.select("position_name", "year", "n", "sketch", ends.alias("last_year")).groupBy("position_name", "last_year")
              .agg(F.sum("n").alias("n"), F.max("year").alias("newest"), F.kll_merge_agg_double("sketch").alias("sketch"))
              .filter(F.col("newest") == F.col("last_year")))
    quantile = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.9)))
    return (merged.withColumn("q", quantile)
            .select("position_name", (F.col("last_year") - seasons + 1).alias("first_year"), "last_year", "n",
                    F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))
