"""Finds benchmark items in documents by a prefix-filtered containment join.

An item is in a document if a window of its words, in order, is. All words of
such a window must occur, so it is enough to look where its rarest one does:
with full containment, that word is the whole prefix a join needs. Words are
ordered by their frequency over all documents. Where a document has a
window's rarest word, the window's place in the text is fixed; places that
would reach beyond the text are out, and the words there are compared.

The windows are broadcast in blocks of a fixed number of rows, so a benchmark
of any size works; documents are never shuffled.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.sources.store import materialize

#: Rows of one broadcast block; a window of ten words takes a few hundred bytes.
BLOCK_ROWS = 100_000
#: Everything in ASCII but letters and digits separates words; upper case is gone by then.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case: runs of ASCII letters, digits and all other non-ASCII characters."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _SEPARATORS), "")


def item_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Each item's distinct windows (``item``, ``window``): runs of ``window`` words, or all words of a shorter item."""
    items = benchmark.select(F.col(item_col).alias("item"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return items.select("item", "words", F.explode(starts).alias("at")).select("item", F.slice("words", F.col("at"), window).alias("window")).distinct()


def _in_blocks(small: DataFrame, key: str, rows: int) -> list[DataFrame]:
    """Cuts a table into broadcasts of about ``BLOCK_ROWS`` rows."""
    blocks = max(1, math.ceil(rows / BLOCK_ROWS))
    return [F.broadcast(small if blocks == 1 else small.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block)) for block in range(blocks)]


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the document's words inside any occurrence of an item's
    window, and ``items`` lists the distinct items with such windows as
    strings in string order. A null text has no words. Items without words are
    never found; an item with a null id marks words as hit but is not listed.
    Repeated rows are returned as often as they come, each with its own
    result. Other columns of either table are not read.
    """
    # The text's hash tells apart rows that share an id.
    words = materialize(
        documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), words_of(F.col(text_col)).alias("words")), "document_words"
    )
    windows = materialize(item_windows(benchmark, item_col, item_text_col, window), "item_windows")
    n_windows = windows.count()

    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    spoken = words.select(F.explode("words").alias("word"))
    counted = _union([spoken.join(block, "word").groupBy("word").agg(F.count("*").alias("n")) for block in _in_blocks(vocabulary, "word", window * n_windows)])
    # A word that no document has makes its windows impossible.
    placed = windows.select("item", "window", F.posexplode("window").alias("place", "word")).join(counted, "word", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "word")).alias("rarest")
    prefixes = placed.groupBy("item", "window").agg(rarest).where("rarest.n > 0")
    prefixes = materialize(prefixes.select("item", "window", F.size("window").alias("length"), "rarest.place", F.col("rarest.word").alias("word")), "window_prefixes")

    at = words.select("id", "hash", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    found = [
        at.join(block, "word").where(fits & (F.slice("words", start + 1, F.col("length")) == F.col("window"))).select("id", "hash", "item", start.alias("start"), (start + F.col("length")).alias("end"))
        for block in _in_blocks(prefixes, "window", n_windows)
    ]
    hits = materialize(_union(found), "benchmark_hits")

    # Words hit: each span counts from where the spans before it have ended.
    before = Window.partitionBy("id", "hash").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("id", "hash", "start", "end").distinct().withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = spans.groupBy("id", "hash").agg(F.sum(F.greatest(F.col("end") - F.greatest("start", "done"), F.lit(0))).alias("n_hit"))
    listed = hits.groupBy("id", "hash").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))

    whole = words.select("id", "hash", F.size("words").cast("long").alias("n_words"))
    for part, name in ((covered, "n_hit"), (listed, "items")):
        part = part.select(F.col("id").alias("_id"), F.col("hash").alias("_hash"), name)
        whole = whole.join(part, whole["id"].eqNullSafe(part["_id"]) & (whole["hash"] == part["_hash"]), "left").drop("_id", "_hash")
    return whole.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
