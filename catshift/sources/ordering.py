"""Numbering rows in a global order without sorting them, or any one group, in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catshift.sources.sinks import materialize


def number_rows(rows: DataFrame, *order: str, column: str = "number") -> DataFrame:
    """``rows`` with their place from 0 in the order of the columns ``order``, as ``column``.

    The first pass sorts range partitions and stores them with each row's place in its own; the
    second adds the rows of all partitions before.  Only one row for each partition is broadcast.
    """
    placed = materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(column, F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_place", "_before"))
