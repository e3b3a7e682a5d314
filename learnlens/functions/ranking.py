"""Global ranks without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.session import cut_lineage

MAX_RANGES = 200
ROWS_PER_BOUND = 20


def with_global_rank(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (a total order).

    Range bounds are taken once from a sample of bounded size. Each row belongs to
    the range its own values fall in, however the rows are partitioned, so that
    row counts of the ranges before it and its place within its range always fit.
    """
    df = cut_lineage(df)  # bounds, counts and ranks must see the same rows
    key = F.struct(*order)
    ranges = min(MAX_RANGES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sample = (df.select(key.alias("key")).orderBy(F.xxhash64("key"), "key").limit(ranges * ROWS_PER_BOUND)
              .agg(F.sort_array(F.collect_set("key")).alias("keys")))
    # One row with an array of at most ``ranges`` bounds.
    bounds = sample.select(F.expr(f"filter(keys, (k, i) -> i % {ROWS_PER_BOUND} = 0)").alias("_bounds"))
    placed = (df.withColumn("_bounds", bounds.scalar()).withColumn("_key", key)
              .withColumn("_range", F.expr("size(filter(_bounds, b -> b <= _key))")).drop("_bounds", "_key"))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (placed.withColumn("_local", local)
            .join(F.broadcast(offsets), "_range")  # one row for each range
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_range", "_local", "_offset"))
