"""Finds words that belong together: phrases that are frequent compared with their parts.

Counts are kept as stripes: a row has a word and all that follows it, each with
its count. Tasks build the stripes of the text they read; those of one word
then meet and are added entry by entry. From the result come the counts of
all phrases, and how much of a phrase's use a longer one covers.

A phrase is no more frequent than its parts, so longer phrases are only
counted where all shorter ones in them may be frequent enough. Tasks know that
from a bitmap of hashes of limited size; a false hit costs time, no accuracy.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.joins import join_groups
from fundlens.sources.store import materialize

UNKNOWN = "und"

#: Bytes of text whose phrases are counted at once; a longer text is a slice of its own.
SLICE_BYTES = 16_000_000
#: Bits of the largest bitmap of frequent phrases (32 MB).
MOST_BITS = 2**28
# Stripes are dealt out in parts with about one in so many words of the corpus, so a common word has several.
_PARTS = 1000
_STRIPE_ROWS = 50_000

_GAP, _BREAK = 1, 2


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[list(b" \t")] = _GAP
    kinds[list(b".,;:!?\n\v\f\r")] = _BREAK
    return kinds


_KINDS = _kinds()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Words:
    """The words of some texts: ``known[word[i]]`` is the i-th one, and ``follows[i]`` tells whether the next one is in the same piece."""

    known: pa.Array
    word: np.ndarray
    follows: np.ndarray


def split_texts(texts: pa.Array) -> Words:
    """Cuts texts into pieces and words, byte by byte; letters A to Z become lower case."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    opens = (offsets[:-1] - offsets[0])[np.diff(offsets) > 0]
    kinds = _KINDS[data]
    inside = kinds == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[opens] = inside[opens]
    stops = kinds == _BREAK
    stops[opens] = True
    piece = np.cumsum(stops, dtype=np.int32)[first]
    starts = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside))
    words = pa.LargeStringArray.from_buffers(len(piece), pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(_LOWER[data[inside]])).dictionary_encode()
    follows = np.zeros(len(piece), bool)
    follows[:-1] = piece[1:] == piece[:-1]
    return Words(words.dictionary, words.indices.to_numpy().astype(np.int64), follows)


@dataclass(frozen=True)
class Frequent:
    """Frequent phrases: a bitmap of their hashes."""

    bitmap: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame) -> Frequent:
        """From a table with the columns ``lang`` and ``phrase``."""
        bits = 2**15
        while bits < min(MOST_BITS, 16 * phrases.count()):
            bits *= 2
        at = F.crc32(F.concat_ws("\n", "lang", "phrase").cast("binary")) % bits
        rows = phrases.select(at.alias("at")).groupBy(F.floor(F.col("at") / 2**15).alias("block")).agg(F.bitmap_construct_agg(F.col("at") % 2**15).alias("bits"))
        bitmap = np.zeros((bits // 2**15, 2**12), np.uint8)
        for block, part in rows.collect():
            bitmap[block] = np.frombuffer(part, np.uint8)
        return cls(bitmap.ravel())

    def holds(self, lang: str, phrases: pa.Array) -> np.ndarray:
        """Whether each phrase is frequent, with few false hits."""
        at = _hashes(phrases, f"{lang}\n") % np.uint64(8 * len(self.bitmap))
        return (self.bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _hashes(phrases: pa.Array, before: str = "") -> np.ndarray:
    start = zlib.crc32(before.encode())
    return np.fromiter((zlib.crc32(name, start) for name in phrases.cast(pa.large_binary()).to_pylist()), np.uint64, len(phrases))


@dataclass(frozen=True)
class Stripes:
    """Counted phrases of one length, by first word.

    Phrase ``i`` consists of the word with the number ``first[i]`` (ascending)
    and ``rest[i]``. Without ``first`` they are single words.
    """

    first: np.ndarray | None
    rest: pa.Array
    counts: np.ndarray


def _rows(lang: str, known: pa.Array, stripes: Stripes, parts: np.ndarray) -> pa.RecordBatch:
    """One row for each first word, or for each part of a common one; ``parts`` has their number for each word.

    Entries are written one to a line, with a tab and the count unless that is one.
    """
    first = np.zeros(len(stripes.rest), np.int64) if stripes.first is None else stripes.first
    own = parts[first]
    part, order = np.zeros(len(first), np.int64), np.arange(len(first))
    if (own > 1).any():
        part[own > 1] = _hashes(stripes.rest.filter(pa.array(own > 1))) % own[own > 1].astype(np.uint64)
        order = np.lexsort((part, first))
    first, part, counts = first[order], part[order], pa.array(stripes.counts[order])
    entries = stripes.rest.take(pa.array(order))
    several = pc.greater(counts, 1)
    counted = pc.binary_join_element_wise(entries.filter(several), counts.filter(several).cast(pa.large_string()), pa.scalar("\t", pa.large_string()))
    entries = pc.replace_with_mask(entries, several, counted)
    starts = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    lines = pc.binary_join(pa.ListArray.from_arrays(np.append(starts, len(first)).astype(np.int32), entries.cast(pa.string())), "\n")
    words = pa.repeat(pa.scalar("", pa.large_string()), len(starts)) if stripes.first is None else known.take(pa.array(first[starts]))
    columns = [pa.repeat(pa.scalar(lang), len(starts)), words.cast(pa.string()), pa.array(part[starts].astype(np.int32)), lines]
    return pa.RecordBatch.from_arrays(columns, ["lang", "first", "part", "entries"])


def _joined(left: pa.Array, right: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(left, right, pa.scalar(" ", pa.large_string()))


def single_words(lang: str, words: Words) -> Iterator[Stripes]:
    yield Stripes(None, words.known, np.bincount(words.word, minlength=len(words.known)))


def frequent_pairs(lang: str, words: Words, singles: Frequent) -> Iterator[Stripes]:
    """Pairs of frequent words."""
    found, counts = np.unique(_pairs(lang, words, singles)[1], return_counts=True)
    first, second = np.divmod(found, max(len(words.known), 1))
    yield Stripes(first, words.known.take(pa.array(second)), counts)


def longer_phrases(lang: str, words: Words, singles: Frequent, doubles: Frequent, longest: int) -> Iterator[Stripes]:
    """Phrases of three words and more in which all pairs of neighbours are frequent."""
    size = max(len(words.known), 1)
    starts, keys = _pairs(lang, words, singles)
    found, number = np.unique(keys, return_inverse=True)
    first, second = np.divmod(found, size)
    rest = words.known.take(pa.array(second))
    here = doubles.holds(lang, _joined(words.known.take(pa.array(first)), rest))[number]
    starts, number = starts[here], number[here]
    linked = np.zeros(len(words.word), bool)
    linked[starts] = True
    for length in range(2, longest):
        here = linked[starts + length - 1]
        starts = starts[here]
        found, number, counts = np.unique(number[here] * size + words.word[starts + length], return_inverse=True, return_counts=True)
        before, last = np.divmod(found, size)
        first, rest = first[before], _joined(rest.take(pa.array(before)), words.known.take(pa.array(last)))
        yield Stripes(first, rest, counts)


def _pairs(lang: str, words: Words, singles: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """Where two frequent words stand together, and a key for both of them that sorts by the first."""
    frequent = singles.holds(lang, words.known)[words.word]
    starts = np.flatnonzero(words.follows & frequent)
    starts = starts[frequent[starts + 1]]
    return starts, words.word[starts] * len(words.known) + words.word[starts + 1]


def _merged(texts: DataFrame, count: Callable[[str, Words], Iterator[Stripes]], common: dict[str, int], purpose: str, least: int = 1) -> DataFrame:
    """Builds stripes in each task, adds those of one word, and stores the phrases that occur ``least`` times: ``lang``, ``phrase``, ``n``.

    ``common`` has the number of parts of common words, by language and word.
    """
    names, numbers = pa.array(list(common), pa.large_string()), np.array([*common.values(), 1])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _sized(batch):
                for lang in pc.unique(rows.column(1)).to_pylist():
                    words = split_texts(rows.column(0).filter(pc.equal(rows.column(1), lang)))
                    own = pc.binary_join_element_wise(pa.scalar(lang, pa.large_string()), words.known, pa.scalar("\n", pa.large_string()))
                    parts = numbers[pc.index_in(own, names).fill_null(len(names)).to_numpy()]
                    for stripes in count(lang, words):
                        found = _rows(lang, words.known, stripes, np.array([_PARTS]) if stripes.first is None else parts)
                        for at in range(0, len(found), _STRIPE_ROWS):
                            yield found.slice(at, _STRIPE_ROWS)

    dealt = texts.mapInArrow(build, "lang string, first string, part int, entries string").repartition("lang", "first", "part")
    entries = dealt.select("lang", "first", "part", F.explode(F.split("entries", "\n", -1)).alias("entry"))
    n = F.when(F.instr("entry", "\t") > 0, F.substring_index("entry", "\t", -1).cast("long")).otherwise(1)
    # Rows with one first word and part are in one task already, so nothing is shuffled again.
    counts = entries.groupBy("lang", "first", "part", F.substring_index("entry", "\t", 1).alias("rest")).agg(F.sum(n).alias("n"))
    phrase = F.when(F.col("first") == "", F.col("rest")).otherwise(F.concat_ws(" ", "first", "rest"))
    return materialize(counts.where(F.col("n") >= least).select("lang", phrase.alias("phrase"), "n"), purpose)


def _sized(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into slices of about ``SLICE_BYTES`` of text."""
    lengths = pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False)
    slice_of = np.cumsum(lengths) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(slice_of)) + 1).tolist(), len(batch)]
    for start, end in itertools.pairwise(edges):
        yield batch.slice(start, end - start)


def _integer(value: int | str) -> Column:
    """An exact number of up to 38 digits, as products may pass 64 bits."""
    return (F.col(value) if isinstance(value, str) else F.lit(value)).cast("decimal(19,0)")


def collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are separated by spaces and tabs, phrases end at punctuation and
    line ends. A phrase has 2 to ``longest`` words and occurs ``a`` times, at
    least ``least``. It is cut in two where that gives the lowest score
    ``floor(2000000 * a / (l + r))``, ``l`` and ``r`` being how often both
    parts occur; the first such place counts. A phrase inside a longer one
    that has ``covered`` percent of its occurrences or more is left out. ``n``
    is the number of words in the language.

    A null text is empty, a null language is ``und``, repeated rows each
    count, and an empty table gives an empty result. Texts of any length are
    read whole. Equal scores are ordered by ``a``, highest first, then by the
    phrase's bytes.
    """
    texts = documents.select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang")).where("text <> ''")
    words = _merged(texts, single_words, {}, "collocation_words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    share = (totals.agg(F.sum("total")).first()[0] or 0) / _PARTS
    # There are at most _PARTS of them.
    common = {f"{row.lang}\n{row.phrase}": int(row.n / share) + 1 for row in words.where(F.col("n") > share).collect()}
    frequent_words = words.where(F.col("n") >= least)
    singles = Frequent.of(frequent_words)
    phrases = pairs = _merged(texts, partial(frequent_pairs, singles=singles), common, "collocation_pairs", least)
    if longest > 2:
        count = partial(longer_phrases, singles=singles, doubles=Frequent.of(pairs), longest=longest)
        phrases = pairs.union(_merged(texts, count, common, "collocation_phrases", least))
    found = _not_covered(phrases, covered).join(_best_cuts(phrases, frequent_words.union(phrases)), ["lang", "phrase"])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return join_groups(best, totals, ["lang"]).select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _not_covered(phrases: DataFrame, covered: int) -> DataFrame:
    """Phrases (``lang``, ``phrase``, ``a``) without those that occur mostly inside a longer one.

    Of all longer phrases around one, those with one more word are the most frequent.
    """
    words = F.split("phrase", " ", -1)
    longer = phrases.where(F.size(words) > 2).select("lang", F.col("n").alias("around"), words.alias("words"))
    shorter = F.array(*(F.array_join(F.slice("words", at, F.size("words") - 1), " ") for at in (1, 2)))
    most = longer.select("lang", F.explode(shorter).alias("phrase"), "around").groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    held = phrases.join(most, ["lang", "phrase"], "left")
    return held.where(F.col("around").isNull() | (_integer("around") * 100 < _integer("n") * covered)).select("lang", "phrase", F.col("n").alias("a"))


def _best_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase's lowest score over all ways to cut it, with the counts ``l`` and ``r`` of the parts."""
    words = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ", -1).alias("words"))
    cuts = words.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = {"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))}
    cuts = cuts.select("lang", "phrase", "a", "k", *(F.array_join(part, " ").alias(name) for name, part in parts.items()))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    scored = cuts.withColumns({"whole": _integer(2_000_000) * _integer("a"), "both": _integer("l") + _integer("r")}).withColumn("score", F.expr("whole div both"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "best.l", "best.r", "best.score")
