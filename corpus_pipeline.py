"""Prepares a folder of documents for training, stage by stage.

Each stage reads what the one before it kept, applies its decisions and hands
documents with the same columns on; the last one packs them into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.decontamination import contamination
from fundlens.llm.jobs import table, tokenizer_file
from fundlens.llm.language import UNDETERMINED, language_of, learn_languages
from fundlens.llm.packing import pack
from fundlens.llm.secrets import redacted
from fundlens.llm.simhash import near_duplicates
from fundlens.sources.store import materialize


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds a key that tells rows apart that share an id, or have none."""
    return docs.withColumn("_key", F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents whose text is in no language, and names the language of those without one.

    A null or empty text and one without letters go. Rows without an id and
    repeated rows stay, each judged by its text. Where ``lang`` is null it
    becomes the language found, unless no document has a language to learn from.
    """
    found = docs.withColumn("_found", language_of(learn_languages(docs), "text")).where("_found.has_letters")
    named = F.coalesce("lang", F.when(F.col("_found.lang") != UNDETERMINED, F.col("_found.lang")))
    return found.withColumn("lang", named).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id.

    Repeated rows are copies too, so one of them stays. Of two texts under one
    id each is judged for itself. A row without an id comes before all others.
    """
    keyed = _keyed(docs)
    rows = near_duplicates(keyed, id_col="_key", shingle=4, distance=4).groupBy("_key", "component_id").agg(F.count("*").alias("n"))
    copies = materialize(rows.where("_key <> component_id or n > 1").withColumn("first", F.expr("_key = component_id")), "copies")
    repeated = keyed.join(copies.where("first").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(copies.select("_key").hint("merge"), "_key", "left_anti").select(docs.columns).union(repeated.select(docs.columns))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold passages of benchmark items.

    Each row is judged by its own text, whatever its id; a null text stays, as
    do all documents if the benchmark is empty.
    """
    keyed = _keyed(docs)
    found = contamination(keyed, table(spark, sf_dir, "benchmark"), id_col="_key").where("n_hit > 0").select("_key").distinct()
    return keyed.join(found.hint("merge"), "_key", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces passwords, keys and tokens in the texts by a mark; every row stays, and a null text stays null.

    ``n_chars`` follows the new text if the table has that column.
    """
    clean = docs.withColumn("text", redacted("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences of 2048 tokens; a null text gives only its end mark."""
    return pack(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the ``documents`` table in ``sf_dir``, writing out what each one keeps."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
