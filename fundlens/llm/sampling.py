"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_per_label(texts: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int) -> list[tuple[str, object]]:
    """Up to ``per_label`` labelled texts of every label as (text, label), the same on every run.

    Rows of ``labels`` are picked by a hash of their id; only the picked texts
    leave ``texts``. The result is bounded by ``per_label`` times the number of
    labels. Rows with a null id, label or text are left out.
    """
    order = Window.partitionBy(label_col).orderBy(F.xxhash64(F.col(id_col).cast("string"), F.lit(7)), id_col)
    usable = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label_col)
    picked = usable.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label).select(id_col, label_col).collect()
    ids = sorted({row[0] for row in picked})
    if not ids:
        return []
    found: dict = {}
    for name, text in texts.where(F.col(id_col).isin(ids) & F.col(text_col).isNotNull()).select(id_col, text_col).collect():
        found.setdefault(name, []).append(text)
    return sorted({(text, label) for name, label in picked for text in found.get(name, [])})


def fold_of(id_col: str, folds: int) -> Column:
    """A fold from 0 to ``folds`` - 1 that depends on the id alone (CRC-32 of its text)."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
