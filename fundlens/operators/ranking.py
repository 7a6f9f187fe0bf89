"""Exact within-group ranks that do not put a whole group into one task.

Peer groups are sectors, and one sector can hold a third of all companies.
A window partitioned by sector would sort that sector in a single task, and
an exact ``median`` would buffer all of its values in one aggregation buffer.
Instead values are ranked wherever they are:

1. rows are counted per (group, value), before anything is shuffled, so a
   value that half of the rows share is one row from then on;
2. those counts are sorted by range, which cuts any group over as many tasks
   as its values need, and each task adds up its own counts;
3. what stands in earlier tasks, one sum per group and task, is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.joins import BROADCAST_ROWS, join_groups
from fundlens.sources.store import materialize


def value_ranks(long: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """One row per distinct value of a group: ``n`` (values in the group), ``lt`` (smaller ones) and ``eq`` (equal ones).

    ``long`` must hold no NULL in ``value``. The sorted counts are stored
    once, so sums and rows come from the same ranges even if a task is
    retried; this runs Spark jobs when called. Store the result if it is read
    more than once.
    """
    groups = list(groups)
    counted = long.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("eq"))
    ranges = materialize(counted.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()), "value_ranges")
    own = Window.partitionBy(*groups, "_range")
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(*groups, "_range").agg(F.sum("eq").alias("_size")).select(
        *[F.col(g).alias(f"_{g}") for g in groups],
        F.col("_range").alias("_of"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(*groups)).alias("n"),
    )
    within = F.sum("eq").over(own.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("eq")
    same = F.col("_range") == F.col("_of")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return ranges.withColumn("_within", within).join(sums, same).select(*groups, value, "n", (F.col("_before") + F.col("_within")).alias("lt"), "eq")


# A value is common if it makes up one in so many values or more; there are no more such values than that.
COMMON = 10_000


def exact_ranks(long: DataFrame, groups: Sequence[str], value: str = "value", ranks: DataFrame | None = None) -> DataFrame:
    """Adds ``n``, ``lt`` and ``eq`` of :func:`value_ranks` to every row of ``long``.

    Rows with a common value, such as a ratio of zero, find its rank where
    they are. A join by value would bring them all to one task.
    """
    keys = [*groups, value]
    ranks = materialize(value_ranks(long, groups, value), "value_ranks") if ranks is None else ranks
    size, total = ranks.agg(F.count("*"), F.coalesce(F.sum("eq"), F.lit(0))).first()
    found = ranks.select(*[F.col(k).alias(f"_{k}") for k in keys], "n", "lt", "eq")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    if size <= BROADCAST_ROWS:
        return long.join(F.broadcast(found), same).select(*long.columns, "n", "lt", "eq")
    is_common = F.col("eq") * COMMON >= total
    common = F.broadcast(found.where(is_common))
    often = long.join(common, same)
    seldom = long.join(common, same, "left_anti").join(found.where(~is_common), same)
    return often.union(seldom).select(*long.columns, "n", "lt", "eq")


def ranked_rows(long: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """``long`` with ``n``, ``lt`` and ``eq`` as in :func:`exact_ranks`, for ranks that only these rows need.

    The rows themselves are dealt by range and ranked there, so none looks
    for its value in a table of ranks. Equal values may lie in several ranges;
    they are then the greatest of one and the least of the next, so at most
    two values per group and range need a sum over ranges. ``groups`` and
    ``value`` hold no NULL. Runs Spark jobs when called.
    """
    groups = list(groups)
    others = [c for c in long.columns if c not in (*groups, value)]
    ranges = materialize(long.repartitionByRange(*groups, value, *others).withColumn("_range", F.spark_partition_id()), "ranked_ranges")
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_size"), F.min(value).alias("_least"), F.max(value).alias("_greatest"))
    sums = materialize(
        sizes.select(
            "*",
            F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_size").over(Window.partitionBy(*groups)).alias("n"),
            F.lag("_greatest").over(Window.partitionBy(*groups).orderBy("_range")).alias("_last"),
        ),
        "range_sums",
    )
    cut = sums.where(F.col("_least") == F.col("_last")).select(*groups, F.col("_least").alias(value)).distinct()
    parts = join_groups(ranges, cut, [*groups, value], "inner").groupBy(*groups, value, "_range").agg(F.count(F.lit(1)).alias("_part"))
    # Only the first of its ranges also holds smaller values.
    first = F.min(F.struct("_range", (F.col("_before") + F.col("_size") - F.col("_part")).alias("lt")))["lt"]
    whole = parts.join(sums, [*groups, "_range"]).groupBy(*groups, value).agg(first.alias("_lt"), F.sum("_part").alias("_eq"))

    own = Window.partitionBy(*groups, "_range")
    within = ranges.select("*", (F.rank().over(own.orderBy(value)) - 1).alias("_within"), F.count(F.lit(1)).over(Window.partitionBy(*groups, "_range", value)).alias("_same"))
    ranked = join_groups(within, sums.select(*groups, "_range", "_before", "n"), [*groups, "_range"])
    return join_groups(ranked, whole, [*groups, value]).select(
        *long.columns, "n", F.coalesce("_lt", F.col("_before") + F.col("_within")).alias("lt"), F.coalesce("_eq", "_same").alias("eq")
    )


# Cut points per block of the two-level search in ``count_below``.
_BLOCK = 32


def count_below(sorted_values: str, x: Column) -> Column:
    """Number of entries of a sorted array smaller than ``x``, in about 2 * sqrt(n) comparisons.

    Every ``_BLOCK``-th entry is compared first; if j of them are smaller,
    the first j blocks lie wholly below ``x`` and only the next block needs
    a closer look.
    """
    arr = F.col(sorted_values)
    block_ends = F.filter(arr, lambda v, i: i % _BLOCK == _BLOCK - 1)
    full_blocks = F.size(F.filter(block_ends, lambda v: v < x))
    candidates = F.slice(arr, full_blocks * _BLOCK + 1, _BLOCK)
    return full_blocks * _BLOCK + F.size(F.filter(candidates, lambda v: v < x))


def average_rank_percentile() -> Column:
    """(lt + (eq + 1) / 2) / n * 100: ties share their average rank, values lie in (0, 100]."""
    both_ends = (F.col("lt") * 2 + F.col("eq") + 1).cast("double")
    return both_ends / F.lit(2.0) / F.col("n").cast("double") * F.lit(100.0)


def middle_value_stats(ranked: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """Per group: ``mean`` and the exact ``median`` (mean of the two middle values for even n).

    The k-th smallest value is the one with lt < k <= lt + eq, so only the
    one or two middle rows of each group contribute, and the aggregate keeps
    its map-side step. ``ranked`` is the result of :func:`value_ranks`.
    """
    n = F.col("n")
    lower_k = F.floor((n + 1) / 2)
    upper_k = F.floor(n / 2) + 1

    def at(k: Column) -> Column:
        hit = (F.col("lt") < k) & (k <= F.col("lt") + F.col("eq"))
        return F.max(F.when(hit, F.col(value)))

    return ranked.groupBy(*groups).agg(
        (F.sum(F.col(value) * F.col("eq")) / F.sum("eq")).alias("mean"),
        ((at(lower_k) + at(upper_k)) / F.lit(2.0)).alias("median"),
    )


def to_long(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """(ids..., metric, value) rows for the non-NULL values of ``metrics``."""
    return (
        df.select(*ids, *metrics)
        .unpivot(list(ids), list(metrics), "metric", "value")
        .where(F.col("value").isNotNull())
    )


def to_wide(long: DataFrame, ids: Sequence[str], metrics: Sequence[str], column: str, suffix: str) -> DataFrame:
    """One row per ids with ``<metric><suffix>`` columns taken from ``column``."""
    return long.groupBy(*ids).agg(
        *[F.max(F.when(F.col("metric") == m, F.col(column))).alias(f"{m}{suffix}") for m in metrics]
    )
