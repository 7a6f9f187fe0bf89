"""Joins of many rows with a small table of their groups (means, medians or matches per key)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.sources.store import materialize

# A per-group table of up to this many rows is sent to every executor.
BROADCAST_ROWS = 200_000
# Beyond that, the rows of one group are spread over this many tasks.
SALTS = 32


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """``rows`` joined with ``groups``, which holds one row per ``keys``.

    One sector can hold a third of all rows, so a shuffle by sector alone
    would overload a task. ``groups`` is stored and counted: a small table is
    broadcast, a large one is repeated once per salt and joined on key and
    salt. ``how`` is 'left' or 'inner'; both ways give the same rows. Runs a
    Spark job when called.
    """
    keys = list(keys)
    stored = materialize(groups, "groups")
    if stored.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(stored), keys, how)
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    # A hash of the whole row, unlike a random number, is the same when a task is retried.
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    return salted.join(stored.withColumn("_salt", salts), [*keys, "_salt"], how).drop("_salt")
