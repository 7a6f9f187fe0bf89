"""Stored leaderboards, and what moved between two of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.numeric import round_half_even
from fundlens.operators import peers
from fundlens.sources.store import RunStore, stages_released
from fundlens.sources.tables import Inputs


def store_leaderboard(spark: SparkSession, inputs: Inputs, store_root: str) -> str:
    """Stores the leaderboard of ``inputs`` as a new run and returns the run's id."""
    run = RunStore(spark, store_root).begin()
    with stages_released(spark):
        scored = peers.comparative_valuation(inputs.financials, inputs.market_data, inputs.companies)
        run.write("leaderboard", peers.leaderboard(peers.score_columns(scored)))
    run.commit()
    return run.run_id


def board_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """How each company moved from one leaderboard to the next; a gained position is a rise."""
    old = previous.select(
        "ticker", F.col("position").alias("previous_position"), F.col("composite_score").alias("previous_score")
    )
    new = current.select("ticker", "position", F.col("composite_score").alias("score"))
    change = (
        F.when(F.col("previous_position").isNull(), "entered").when(F.col("position").isNull(), "left").otherwise("stayed")
    )
    return old.join(new, "ticker", "full").select(
        "ticker",
        change.alias("change"),
        "previous_position",
        "position",
        (F.col("previous_position") - F.col("position")).alias("positions_gained"),
        "previous_score",
        "score",
        round_half_even(F.col("score") - F.col("previous_score"), 1).alias("score_change"),
    )


def leaderboard_changes(spark: SparkSession, store_root: str, previous: str, current: str) -> DataFrame:
    """Compares two stored leaderboard runs, which stay as they are."""
    store = RunStore(spark, store_root)
    boards = [spark.read.parquet(store.datasets(run)["leaderboard"][0]) for run in (previous, current)]
    return board_changes(*boards)
