"""Corpus jobs: each applies one operator of this package to a folder of Parquet tables.

Every function takes ``(spark, data_dir)`` and returns one row per document,
page, conversation or packed piece with the operator's result, or digests of
it where the result itself is long.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.chat import format_conversations, turns_of, unescaped
from fundlens.llm.collocations import collocations
from fundlens.llm.decontamination import contamination
from fundlens.llm.imatch import fingerprint_of, learn_lexicon, likeness
from fundlens.llm.language import language_of, learn_languages
from fundlens.llm.main_text import learn_main_text, main_text_of
from fundlens.llm.packing import pack
from fundlens.llm.repeats import remove_repeats
from fundlens.llm.sampling import fold_of
from fundlens.llm.secrets import PATTERN_KINDS, secrets_of
from fundlens.llm.simhash import near_duplicates
from fundlens.llm.top_k_search import highest_products
from fundlens.llm.toxicity import learn_toxicity, toxicity_of
from fundlens.llm.vector_codes import compress
from fundlens.operators.joins import join_groups
from fundlens.sources.store import materialize

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the labels of three quarters of the documents.

    ``held_out`` marks the documents whose labels were not used.
    """
    documents = table(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = learn_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat ten-word passages of benchmark items, and of how many items."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def edited_fingerprints(documents: DataFrame, edited: DataFrame) -> DataFrame:
    """Fingerprints of documents and of edited versions of them, and how alike they are.

    The lexicon comes from all ``documents``. ``edited`` has ``doc_id``,
    ``text``, ``edited_text`` and ``next_id``, the id of another document to
    compare with.
    """
    lexicon = learn_lexicon(documents)
    found = edited.select(
        "doc_id",
        "next_id",
        F.char_length("text").cast("long").alias("n_chars"),
        _digest(F.col("edited_text")).alias("edited_sha256"),
        fingerprint_of(lexicon, "text").alias("fingerprint"),
        fingerprint_of(lexicon, "edited_text").alias("edited_fingerprint"),
    )
    found = materialize(found, "fingerprints")
    following = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return found.join(following, "next_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = table(spark, data_dir, "pages").select("page_id", "url", main_text_of(learn_main_text(), "html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document: how many of each kind, and where."""
    found = table(spark, data_dir, "documents").select("doc_id", secrets_of("text").alias("found"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in PATTERN_KINDS]
    by_pattern = F.filter("found", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select("doc_id", *counts, _digest(written(by_pattern)).alias("base_sha256"), written(F.col("found")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes or more that occur more than once."""
    found = remove_repeats(table(spark, data_dir, "documents"), length=200)
    n_bytes = F.octet_length("kept").cast("long") + F.col("n_removed")
    return found.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies that it belongs to."""
    found = near_duplicates(table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labelled documents."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 3) == 1
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = learn_toxicity(documents, labels)
    found = documents.select("doc_id", held_out.alias("held_out"), toxicity_of(model, "text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations for training and reads them back from the formatted text.

    Returns for each conversation its turns and the text that is trained on,
    both as digests, and the length of the formatted text.
    """
    formatted = format_conversations(conversations)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    spans = F.transform("generated", lambda s: F.col("formatted").substr(s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))
    trained = F.array_join(F.transform(spans, unescaped), "")
    return (
        formatted.withColumn("turns", turns_of("formatted"))
        .withColumn("trained", trained)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            _digest(turns).alias("turns_sha256"),
            F.char_length("trained").cast("long").alias("loss_chars"),
            _digest(F.col("trained")).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    found = pack(table(spark, data_dir, "documents"), tokenizer_file())
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as a code of four bytes, with its error and that of all embeddings with the same label."""
    codes, codebooks = compress(table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"), carried=["label"])
    # Two keys without nulls, so that rows without a label find each other.
    keys = {"labelled": F.col("label").isNotNull(), "known_label": F.coalesce("label", F.lit(0))}
    codes = materialize(codes.withColumns(keys), "vector_codes")
    errors = codes.groupBy(*keys).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for x in codebooks.ravel()).encode()).hexdigest()
    return join_groups(codes, errors, list(keys)).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner products with every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = highest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most often compared with their parts."""
    return collocations(table(spark, data_dir, "documents"))
