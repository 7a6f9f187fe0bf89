"""The closest peers of every company by financial profile, without comparing whole sectors.

A profile is a point made of a company's percentiles. Companies are sorted
along a Z-order curve within their sector and cut into blocks, so a block
holds similar companies. Every profile finds its nearest companies in its own
block first; the distance of the last of them bounds the search, and only
blocks whose bounding box lies within that distance are searched as well.
Such blocks are found through wider boxes around neighbouring blocks, so a
profile is not held against every block of its sector. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.joins import BROADCAST_ROWS
from fundlens.operators.ordering import with_global_position
from fundlens.sources.store import materialize

BLOCK_ROWS = 1024
# Bits per percentile in the Z-order code: 256 steps between 0 and 100.
_BITS = 8


def _z_order(columns: Sequence[str]) -> Column:
    """Interleaves the leading bits of the percentiles, so near codes mostly mean near profiles."""
    code = F.lit(0).cast("bigint")
    for i, c in enumerate(columns):
        step = F.least(F.lit(2**_BITS - 1), F.floor(F.col(c) * (2**_BITS / 100.0))).cast("bigint")
        for bit in range(_BITS):
            code = code + F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1).cast("bigint")), bit * len(columns) + i)
    return code


def _nearest(queries: pd.DataFrame, block: pd.DataFrame, columns: Sequence[str], k: int) -> pd.DataFrame:
    """The k nearest rows of a block for each query, ties by ticker: the query's sector and point, peer_ticker and distance.

    Rows beyond a query's ``_reach`` are left out, if it has one.
    """
    block = block.sort_values("ticker")
    tickers = block["ticker"].to_numpy()
    points = block[list(columns)].to_numpy()
    wanted = queries[list(columns)].to_numpy()
    reach = queries["_reach"].to_numpy() if "_reach" in queries else np.full(len(queries), np.inf)
    k = min(k, len(points))
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start in range(0, len(wanted), BLOCK_ROWS):
        part = wanted[start : start + BLOCK_ROWS]
        squares = np.zeros((len(part), len(points)))
        for d in range(len(columns)):
            squares += (part[:, d, None] - points[None, :, d]) ** 2
        distances = np.sqrt(squares)
        # Only rows up to the k-th distance are sorted; equal distances can make them more than k.
        limit = np.minimum(np.partition(distances, k - 1, axis=1)[:, k - 1], reach[start : start + BLOCK_ROWS])
        query, row = np.nonzero(distances <= limit[:, None])
        distance = distances[query, row]
        order = np.lexsort((row, distance, query))
        query, row, distance = query[order], row[order], distance[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query[first] + start, row[first], distance[first]))
    query, row, distance = (np.concatenate(x) for x in zip(*found))
    out = queries[["sector", *columns]].iloc[query].reset_index(drop=True)
    return out.assign(peer_ticker=tickers[row], distance=distance)


def _bounds(rows: DataFrame, by: Sequence[str], low: dict[str, str], high: dict[str, str]) -> DataFrame:
    """The bounding box of each group: ``_low_<c>`` and ``_high_<c>`` from the columns that ``low`` and ``high`` name."""
    return rows.groupBy(*by).agg(*[F.min(v).alias(f"_low_{c}") for c, v in low.items()], *[F.max(v).alias(f"_high_{c}") for c, v in high.items()])


def block_areas(boxes: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``boxes`` with their ``_area``, and the box around each area.

    An area has as many neighbouring blocks as there are areas, so finding
    the blocks near a profile takes a number of comparisons that grows with
    the square root of their count.
    """
    boxes = boxes.withColumn("_area", F.floor(F.col("_block") / max(1, math.isqrt(boxes.count()))))
    return boxes, _bounds(boxes, ["sector", "_area"], {c: f"_low_{c}" for c in columns}, {c: f"_high_{c}" for c in columns})


def closest_peers(profiles: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Up to ``k`` peers of the same sector per company, nearest first, ties by ticker.

    ``profiles`` holds ticker (unique), sector and ``columns``, percentiles
    without NULLs. Companies with equal profiles share one search, and only
    the first k + 1 of them can be anyone's peers, so copies stay cheap.
    Runs Spark jobs when called.
    """
    columns, k = list(columns), int(k)
    point = ["sector", *columns]
    members = materialize(profiles.select("ticker", *point), "profiles")
    same = Window.partitionBy(*point).orderBy("ticker")
    candidates = members.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= k + 1)
    placed = with_global_position(
        candidates.withColumn("_z", _z_order(columns)), [F.col("sector"), F.col("_z"), F.col("ticker")], "_at"
    ).withColumn("_block", F.floor((F.col("_at") - 1) / BLOCK_ROWS))
    placed = materialize(placed.select("ticker", *point, "_copy", "_block"), "profile_blocks")

    point_type = ", ".join(f"{c} double" for c in columns)
    found_type = f"sector string, {point_type}, peer_ticker string, distance double"

    def search_own(block: pd.DataFrame) -> pd.DataFrame:
        return _nearest(block[block["_copy"] == 1], block, columns, k + 1)

    def search_other(visitors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _nearest(visitors, block, columns, k + 1)

    own = materialize(placed.groupBy("sector", "_block").applyInPandas(search_own, found_type), "own_block_peers")
    # A block with fewer than k + 1 companies sets no bound.
    reach = own.groupBy(*point).agg(
        F.when(F.count(F.lit(1)) > k, F.max("distance")).otherwise(F.lit(float("inf"))).alias("_reach")
    )
    own_points = {c: c for c in columns}
    boxes, areas = block_areas(materialize(_bounds(placed, ["sector", "_block"], own_points, own_points), "profile_boxes"), columns)
    if boxes.count() <= BROADCAST_ROWS:
        boxes = F.broadcast(boxes)
    gap = F.lit(0.0)
    for c in columns:
        outside = F.greatest(F.col(f"_low_{c}") - F.col(c), F.col(c) - F.col(f"_high_{c}"), F.lit(0.0))
        gap = gap + outside * outside
    # The margin keeps blocks that only rounding would put out of reach.
    near = F.sqrt(gap) <= F.col("_reach") + 1e-9
    home = placed.where("_copy = 1").select(*point, F.col("_block").alias("_home"))
    visits = (
        reach.join(home, point)
        .join(F.broadcast(areas), "sector")
        .where(near)
        .select(*point, "_reach", "_home", "_area")
        .join(boxes, ["sector", "_area"])
        .where((F.col("_block") != F.col("_home")) & near)
        .select(*point, "_reach", "_block")
    )
    other = visits.groupBy("sector", "_block").cogroup(placed.groupBy("sector", "_block")).applyInPandas(search_other, found_type)

    nearest = Window.partitionBy(*point).orderBy("distance", "peer_ticker")
    best = own.unionByName(other).withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k + 1)
    lists = best.groupBy(*point).agg(F.sort_array(F.collect_list(F.struct("distance", "peer_ticker"))).alias("_found"))
    peers = F.slice(F.filter("_found", lambda p: p["peer_ticker"] != F.col("ticker")), 1, k)
    return members.join(lists, point).select("ticker", F.posexplode(peers).alias("_i", "_peer")).select(
        "ticker",
        (F.col("_i") + 1).cast("int").alias("position"),
        F.col("_peer.peer_ticker").alias("peer_ticker"),
        F.col("_peer.distance").alias("distance"),
    )
