"""Skew-safe positional numbering.

``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to one
task. One product family can hold a quarter of all items, so positional ids
(instance ordinals, chunk numbers) are computed in two phases instead:

1. range-partition the rows by (group, order) into slices, so every slice
   holds a contiguous run of the global order and no slice is larger than an
   even share of the data;
2. number rows inside each (slice, group) piece and add the number of rows of
   the same group in all earlier slices, taken from a small table of piece
   sizes (at most slices + groups rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulefold.session import shared_root


def _slice_count(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def number_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | object],
                  name: str = "ordinal", slices: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group.

    ``order_cols`` must order the rows of a group totally (ties get arbitrary
    but distinct positions). Equivalent to
    ``row_number() over (partition by group order by order) - 1``.
    """
    group_cols = list(group_cols)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = _slice_count(df, slices)
    shared_root(df.sparkSession)
    # Both branches below must see the same slices. Range bounds are sampled per
    # exchange, and Catalyst prunes the branches differently, so the sliced rows
    # are checkpointed once to shared storage and read by both.
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order_exprs)
                .withColumn("_slice", F.spark_partition_id())
                .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *group_cols).orderBy(*order_exprs)) - 1)
    sizes = ranged.groupBy("_slice", *group_cols).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *group_cols,
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, on=["_slice", *group_cols], how="inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_slice", "_local", "_offset")


def number_all(df: DataFrame, order_cols: Sequence[str | object], name: str = "ordinal",
               slices: int | None = None) -> DataFrame:
    """Global 0-based position of each row in ``order_cols`` order, without a single-task window."""
    return number_within(df.withColumn("_all", F.lit(0)), ["_all"], order_cols, name, slices).drop("_all")
