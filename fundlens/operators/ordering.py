"""Global order with consecutive positions, without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.sources.store import materialize

# monotonically_increasing_id() puts the partition index above bit 33 and
# the row's index within the partition below it.
_ROW_BITS = 33


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sorts ``df`` by ``order`` and numbers the rows 1..n in that order.

    ``row_number()`` over an unpartitioned window would move every row into
    a single task. Here the sort is range-partitioned across tasks, and each
    row keeps its sorted partition and its index inside it. The tagged rows
    are written once to the shared work folder, so the counts and the rows
    come from the same files even if a task is retried. A row's position is
    the number of rows in earlier partitions plus its index; only one count
    per partition is aggregated and broadcast, a table bounded by the
    partition count, not by the data. ``order`` must be a total order (end
    it with a unique key). Runs a Spark job when called.
    """
    row_id = F.monotonically_increasing_id()
    tagged = df.orderBy(*order).select(
        "*",
        F.shiftright(row_id, _ROW_BITS).alias("_part"),
        row_id.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_index"),
    )
    stored = materialize(tagged, "ordered")
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: ordering it needs no data-sized window.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    positioned = stored.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_index") + 1).cast("int")
    )
    return positioned.drop("_part", "_index", "_offset")
