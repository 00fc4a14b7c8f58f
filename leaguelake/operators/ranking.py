"""Positions (row numbers) within groups that stay distributed when one group is huge.

`row_number() OVER (PARTITION BY g ORDER BY o)` sends every row of a group to one task. A very
large open league can hold a large share of all rows, so instead the rows are globally sorted
(range partitioned, which splits a big group over many tasks), each row gets its rank inside
its sort partition, and a small table of per-(group, partition) counts supplies the offset of
the rows of the same group that sit in earlier partitions. The numbered rows are checkpointed
once, so the offsets and the output agree and the input is computed a single time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def position_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Add `name` = 1..n within each group, in `order_cols` order.

    `order_cols` should make the order total (end with a key); rows that tie on every order
    column get distinct but arbitrary positions among themselves.
    """
    groups = [F.col(c) for c in group_cols]
    # Written once to the checkpoint folder: both the offsets and the final projection read
    # the same row numbers, and the sorted input is not computed twice.
    ordered = materialize(
        df.orderBy(*groups, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        reliable=True,
    )
    bounds = ordered.groupBy(*group_cols, "_part").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    keys = [*group_cols, "_part"]
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    bounds = bounds.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    condition = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    joined = ordered.join(bounds, condition, "inner")
    position = (F.col("_row") - F.col("_first") + F.col("_before") + F.lit(1)).cast("int")
    return joined.select(*[F.col(c) for c in df.columns], position.alias(name))
