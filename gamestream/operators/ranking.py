"""Exact positions and running counts within ordered groups, split across tasks.

A window ``partitionBy(group).orderBy(...)`` sorts each group inside one task,
so a group holding a large share of the rows (one channel-day, one very active
player) lands on a single executor.  Here the rows are range-partitioned on
``group + order`` instead, so a large group is cut into several contiguous
ranges.  Each task numbers its own slice, a small table of per-slice totals
gives every slice its offset, and a join adds the offset back.

The numbered slices are written once as a table below the shared folder and
read back: slice ids come from a range partitioning whose sampled bounds
depend on upstream row order, so recomputing them in two branches of a plan
(or after a lost executor) could number the rows differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamestream.session import RoundTables


def ordered_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    flag_col: str | None = None,
    position_col: str = "position",
    running_col: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group, in ``order_cols`` order.

    ``order_cols`` must order the rows of a group totally.  With ``flag_col``
    (0 or 1), also add ``running_col``: the sum of the flag over the group's rows
    up to and including this one.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group_cols + order_cols
    sliced = df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id())

    in_slice = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    local = sliced.withColumn("_local", F.row_number().over(in_slice) - 1)
    totals = [F.count(F.lit(1)).alias("_n")]
    if flag_col:
        running = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_local_run", F.sum(F.col(flag_col)).over(running))
        totals.append(F.sum(F.col(flag_col)).alias("_f"))

    local = RoundTables(spark, "positions").write(local)
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy("_slice", *group_cols).agg(*totals)
    offsets = offsets.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if flag_col:
        offsets = offsets.withColumn("_off_run", F.coalesce(F.sum("_f").over(before), F.lit(0)))
    offsets = offsets.drop("_n", "_f")

    # Null group keys are a group of their own.
    keys = ["_slice", *group_cols]
    offsets = offsets.withColumnsRenamed({key: f"_of_{key}" for key in keys})
    same = [local[key].eqNullSafe(offsets[f"_of_{key}"]) for key in keys]
    out = local.join(offsets, same, "inner").drop(*[f"_of_{key}" for key in keys])
    out = out.withColumn(position_col, (F.col("_local") + F.col("_off")).cast("bigint"))
    if flag_col:
        out = out.withColumn(running_col, (F.col("_local_run") + F.col("_off_run")).cast("bigint"))
    return out.drop("_slice", "_local", "_off", "_local_run", "_off_run")
