"""Global row order and running totals without a global sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popstrat.session import scratch_dir

#: monotonically_increasing_id() holds the partition above these bits and the row within it below.
ROW_BITS = 33


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, *order: str | Column) -> DataFrame:
    """Sort all rows over range partitions and add ``position``, which rises in that order.

    Positions hold for one evaluation: store the result before using them.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.withColumn("position", F.monotonically_increasing_id())


def add_before(df: DataFrame, name: str, amount: Column) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all partitions before the row's own.

    ``df`` has stored positions.  The totals have one row for each partition of
    the sort, so they are always small enough to broadcast.
    """
    part = F.shiftright("position", ROW_BITS)
    totals = df.groupBy(part.alias("_part")).agg(F.sum(amount).alias("_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(name))
    return df.join(F.broadcast(totals), part == F.col("_part")).drop("_part")


def add_index(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the gapless place of each row, from 0, in the order of stored positions."""
    row = F.col("position").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return add_before(df, "_earlier", F.lit(1)).withColumn(name, F.col("_earlier") + row).drop("_earlier")
