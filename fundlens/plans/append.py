"""All-or-nothing appends of statement batches to the stored statements table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.quality import one_row
from fundlens.sources.store import AppendTable
from fundlens.sources.tables import declared

KEY = ["ticker", "fiscal_year"]


def batch_violations(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """One row: batch rows with a NULL key, keys repeated in the batch, keys already stored."""
    keyed = batch.where(F.col("ticker").isNotNull() & F.col("fiscal_year").isNotNull())
    null_keys = batch.agg(
        F.count_if(F.col("ticker").isNull() | F.col("fiscal_year").isNull()).alias("null_key_rows")
    )
    repeated = (
        keyed.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("repeated_keys"))
    )
    present = keyed.select(*KEY).distinct().join(stored.select(*KEY), KEY, "left_semi").agg(
        F.count(F.lit(1)).alias("stored_keys")
    )
    return one_row([null_keys, repeated, present])


def append_statements(table: AppendTable, batch: DataFrame) -> DataFrame:
    """Appends ``batch`` (columns matched by name) unless any key is NULL, repeated or stored.

    A rejected batch leaves the table unchanged. Returns the stored table
    after the attempt.
    """
    batch = declared(batch, "financials")
    found = batch_violations(table.read(), batch).first()
    if all((found[c] or 0) == 0 for c in ("null_key_rows", "repeated_keys", "stored_keys")):
        table.append(batch)
    return table.read()
