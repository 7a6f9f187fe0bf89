"""Keeps multiples and scores current while market quotes arrive on a stream.

After each micro-batch the newest quote of every ticker and the valuation
table are stored together as one run of a ``RunStore``. Merging quotes gives
the same result in any order and when a batch is applied twice, so a restart
from the stream's checkpoint needs no clean-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.functions import metrics as M
from fundlens.functions.numeric import constant_in_group, finite_or_null
from fundlens.operators import peers
from fundlens.schemas import MARKET_SCHEMA
from fundlens.sources.store import RunStore, materialize, stages_released
from fundlens.sources.tables import Inputs

QUOTE = ("price", "market_cap")


def newest_quotes(quotes: DataFrame) -> DataFrame:
    """Per ticker the quote with the greatest date, a missing date being the oldest.

    ``disputed`` marks tickers with differing quotes on that date. They stay
    in the table, as a later quote settles them.
    """
    rows = F.count(F.lit(1))
    agree = constant_in_group("price", rows) & constant_in_group("market_cap", rows) & ~F.bool_or("disputed")
    by_date = quotes.groupBy("ticker", "as_of_date").agg(*[F.min(c).alias(c) for c in QUOTE], (~agree).alias("disputed"))
    newest = by_date.groupBy("ticker").agg(F.max(F.struct("as_of_date", *QUOTE, "disputed")).alias("_newest"))
    return newest.select("ticker", "_newest.*")


def valued(universe: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every company of the universe at its newest undisputed quote, with multiples and composite score."""
    usable = quotes.where(~F.col("disputed")).drop("disputed")
    priced = universe.drop(*M.MULTIPLES).join(usable, "ticker", "left")
    priced = materialize(priced.select("*", *[fn().alias(name) for name, fn in M.MULTIPLES.items()]), "priced_universe")
    return peers.with_scores(peers.with_percentiles(priced)).select(
        "ticker", "sector", *QUOTE, "as_of_date", "pe_ratio", "ev_ebitda", "pb_ratio", "fcf_yield", "composite_score"
    )


def start_valuation(
    spark: SparkSession, source_dir: str, statements: Inputs, root: str, checkpoint: str, max_files_per_trigger: int = 1000
) -> StreamingQuery:
    """Values companies at the quotes arriving as Parquet files in ``source_dir``.

    ``statements`` gives companies and financials; its quotes are not used.
    Runs until the files present now are processed; starting again with the
    same ``checkpoint`` and ``root`` goes on from there.
    """
    no_quotes = spark.createDataFrame([], MARKET_SCHEMA)
    universe = peers.stored_universe(statements.financials, no_quotes, statements.companies)
    store = RunStore(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col("ticker").isNotNull()).select(
            "ticker", "as_of_date", *[finite_or_null(c).alias(c) for c in QUOTE], F.lit(False).alias("disputed")
        )
        known = store.read("quotes") if store.current_run() else None
        run = store.begin()
        path = run.write("quotes", newest_quotes(arrived if known is None else known.unionByName(arrived)))
        with stages_released(spark):
            run.write("valuation", valued(universe, spark.read.parquet(path)))
        run.commit()

    stream = spark.readStream.schema(MARKET_SCHEMA).option("maxFilesPerTrigger", int(max_files_per_trigger))
    return (
        stream.parquet(source_dir)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_valuation(spark: SparkSession, root: str) -> DataFrame:
    """The valuation table as of the last completed batch."""
    return RunStore(spark, root).read("valuation")
