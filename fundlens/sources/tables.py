"""Scans of the three input tables stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.schemas import SCHEMAS


@dataclass(frozen=True)
class Inputs:
    """The company list, annual statements and market snapshot, as delivered."""

    companies: DataFrame
    financials: DataFrame
    market_data: DataFrame


def declared(df: DataFrame, table: str) -> DataFrame:
    """Selects a table's declared columns, by name, in declared order and types."""
    schema = SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Scans one stored table; columns come back in declared order whatever the file order."""
    return declared(spark.read.parquet(path), table)


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Scans ``companies``, ``financials`` and ``market_data`` Parquet tables in ``data_dir``."""
    base = data_dir.rstrip("/")
    return Inputs(
        companies=read_table(spark, f"{base}/companies.parquet", "companies"),
        financials=read_table(spark, f"{base}/financials.parquet", "financials"),
        market_data=read_table(spark, f"{base}/market_data.parquet", "market_data"),
    )
