"""Companies that no peer beats on every count: a shortlist that needs no weights.

A company is beaten if a peer is at least as good in all measures and better
in one. Whoever is beaten within a few rows is beaten within all, so every
batch drops its beaten rows where it is read. The few that are left meet in
slices of their sector first and then in the sector as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slices in which the rows of a sector meet before all that are left do.
SLICES = 64
_ROWS = 256


def unbeaten_points(points: np.ndarray) -> np.ndarray:
    """Marks the rows of ``points`` that no other row beats; less is better in every column, equal rows do not beat each other."""
    # In sorted order a point can only be beaten by one before it.
    distinct, which = np.unique(points, axis=0, return_inverse=True)
    kept, found = distinct[:0], np.zeros(len(distinct), bool)
    for at in range(0, len(distinct), _ROWS):
        rows = np.arange(at, min(at + _ROWS, len(distinct)))
        rows = rows[~(kept[None, :, :] <= distinct[rows, None, :]).all(axis=2).any(axis=1)]
        beats = (distinct[None, rows] <= distinct[rows, None]).all(axis=2)
        np.fill_diagonal(beats, False)
        rows = rows[~beats.any(axis=1)]
        found[rows] = True
        kept = np.concatenate([kept, distinct[rows]])
    return found[which.ravel()]


def unbeaten(rows: DataFrame, group: str, low: Sequence[str], high: Sequence[str]) -> DataFrame:
    """Those of ``rows`` that none of the same ``group`` beats; ``low`` columns are better when lower, ``high`` ones when higher.

    These columns must hold no NULL. Rows that are equal in all of them stay
    together or go together.
    """

    def best(frame: pd.DataFrame) -> pd.DataFrame:
        points = np.column_stack([*(frame[c].to_numpy(float) for c in low), *(-frame[c].to_numpy(float) for c in high)])
        return frame[unbeaten_points(points)]

    def best_of_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, own in batch.groupby(group, sort=False):
                yield best(own)

    left = rows.mapInPandas(best_of_each, rows.schema)
    slices = F.pmod(F.xxhash64(*rows.columns), F.lit(SLICES)).alias("slice")
    return left.groupBy(group, slices).applyInPandas(best, rows.schema).groupBy(group).applyInPandas(best, rows.schema)
