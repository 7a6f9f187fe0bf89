"""I-Match fingerprints: a text is known by its terms of middling document frequency.

Terms that nearly every document has say little and terms that hardly any
other has break with every typing error, so terms whose inverse document
frequency lies within a band count in full and only a fixed sample of the
others does. No term's part depends on how many terms of the band a text has,
so a few added words never change what the rest is known by. The lexicon is thinned at
random several times, at several rates; each thinned lexicon gives one hash
of the text's distinct terms. A small edit changes some of the hashes only,
so the share of equal hashes tells how alike two texts are, for short texts
(dense lexicons) as for long ones (sparse lexicons).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.words import mix, slices, split_words
from fundlens.sources.store import materialize

#: Shares of the lexicon that thinned lexicons keep; of each there are ``_COPIES`` random ones.
_RATES = tuple(0.5 * 0.35**k for k in range(6))
_COPIES = 10
_TERM_BITS, _BEGUN_BITS = 48, 21
#: Of the terms outside the lexicon a text is also known by those with the lowest hashes: this share of all terms, and so many at least.
_OTHER_SHARE, _OTHER_TERMS = 1 / 8, 8
_SLICE_CHARS = 250_000
_FLUSH = 1_000_000


@dataclass(frozen=True)
class Lexicon:
    """The terms that count in full, sorted, and a table of their first bits that rules most others out."""

    terms: np.ndarray
    begun: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray) -> Lexicon:
        begun = np.zeros(1 << _BEGUN_BITS, bool)
        begun[terms >> np.uint64(_TERM_BITS - _BEGUN_BITS)] = True
        return cls(np.sort(terms), begun)

    def holds(self, terms: np.ndarray) -> np.ndarray:
        found = self.begun[terms >> np.uint64(_TERM_BITS - _BEGUN_BITS)]
        likely = terms[found]
        if len(likely):
            found[found] = self.terms[np.minimum(np.searchsorted(self.terms, likely), len(self.terms) - 1)] == likely
        return found


def _distinct(text: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, sorted. Text numbers and terms share one 64-bit key, which sorts fast."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(_TERM_BITS)) | terms)
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return (keys >> np.uint64(_TERM_BITS)).astype(np.int64), keys & np.uint64(2**_TERM_BITS - 1)


def _terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the term of every word; a term is a 48-bit hash."""
    words = split_words(texts)
    return words.text, words.hashes() >> np.uint64(64 - _TERM_BITS)


def _summed(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    terms, which = np.unique(terms, return_inverse=True)
    return terms, np.bincount(which, counts, len(terms))


def _repeated_texts(df: DataFrame, text_col: str) -> DataFrame:
    """The hash (``_text``) of each text that several rows have, and their number (``_rows``)."""
    found = df.groupBy(_text_hash(text_col).alias("_text")).agg(F.count("*").alias("_rows")).where("_rows > 1")
    return materialize(found, "repeated_texts")


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def document_frequencies(df: DataFrame, text_col: str = "text", repeated: DataFrame | None = None) -> DataFrame:
    """The number of different texts that hold each term (``term``, ``n_docs``), over all rows.

    Each of several rows with the same text counts for its share of one.
    Tasks count what they read before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return _summed(np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]))

        def batch(terms: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

        for rows in batches:
            share, done = 1 / rows.column(1).to_numpy(), 0
            for run in slices(rows.column(0).to_pylist()):
                text, terms = _distinct(*_terms(run))
                held.append(_summed(terms, share[done + text]))
                done += len(run)
                if sum(len(x) for x, _ in held) > _FLUSH:
                    held = [merged()]
                    if len(held[0][0]) > _FLUSH // 2:
                        yield batch(*held.pop())
        if held:
            yield batch(*merged())

    repeated = _repeated_texts(df, text_col) if repeated is None else repeated
    texts = df.select(F.col(text_col).alias("text"), _text_hash(text_col).alias("_text")).join(repeated, "_text", "left")
    counts = texts.select("text", F.coalesce("_rows", F.lit(1)).alias("rows")).mapInArrow(count, "term long, n double")
    return counts.groupBy("term").agg(F.round(F.sum("n")).cast("long").alias("n_docs"))


def learn_lexicon(df: DataFrame, text_col: str = "text", rarest: float = 0.001, commonest: float = 0.1) -> Lexicon:
    """The terms found in a share of all different texts between ``rarest`` and ``commonest``, and a sample of commoner ones.

    A term that is k times as common as ``commonest`` is taken with a chance
    of one in k, so near copies that make up much of the corpus still have
    terms to be known by. Frequencies are counted over every row. The
    lexicon's size has a bound that does not grow with the corpus: the mean
    number of distinct terms in a document divided by ``rarest``.
    """
    repeated = _repeated_texts(df, text_col)
    n = df.count() - (repeated.agg(F.sum(F.col("_rows") - 1)).first()[0] or 0)
    # Terms are evenly spread hashes, so their own value draws the sample; within the band the limit is above them all.
    drawn = F.col("term").cast("double") * F.col("n_docs") < 2.0**_TERM_BITS * max(commonest * n, 1.0)
    found = document_frequencies(df, text_col, repeated).where((F.col("n_docs") >= rarest * n) & drawn)
    return Lexicon.of(found.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprints(lexicon: Lexicon, texts: Iterable[str | None]) -> list[str]:
    """One hash of four hexadecimal digits for each thinned lexicon; zeros where it has no term of the text."""
    found = []
    for run in slices(texts, _SLICE_CHARS):
        text, terms = _distinct(*_terms(run))
        counts = lexicon.holds(terms)
        # The others come in the order of their hashes: the first few of each text count, and all low ones.
        others = np.flatnonzero(~counts)
        place = np.arange(len(others)) - np.searchsorted(text[others], text[others])
        counts[others] = (place < _OTHER_TERMS) | (terms[others] < np.uint64(_OTHER_SHARE * 2**_TERM_BITS))
        text, terms = text[counts], terms[counts]
        hashes = np.zeros((len(run), len(_RATES), _COPIES), dtype=">u2")
        for copy in range(_COPIES):
            drawn = mix(terms ^ np.uint64((copy + 1) * 0x9E3779B97F4A7C15 % 2**64))
            own = text
            for level, rate in enumerate(_RATES):
                keep = drawn < np.uint64(int(rate * 2**64))
                own, drawn = own[keep], drawn[keep]
                if len(own):
                    first = np.flatnonzero(np.diff(own, prepend=-1))
                    total = mix(np.add.reduceat(mix(drawn), first)) >> np.uint64(48)
                    hashes[own[first], level, copy] = np.maximum(total, 1)
        found += [row.tobytes().hex() for row in hashes]
    return found


def fingerprint_of(lexicon: Lexicon, text: Column | str) -> Column:
    """A string column with the fingerprint of each text; equal texts have equal fingerprints.

    A null text counts as empty. A text without words has a fingerprint of
    zeros only. Texts of any length are read whole.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(fingerprints(lexicon, (text.as_py() for text in batch)), pa.string())

    return F.arrow_udf(compute, "string").asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def alike(one: list[str | None], other: list[str | None]) -> np.ndarray:
    """How alike pairs of fingerprints are; see :func:`likeness`."""
    shape = (len(one), len(_RATES), _COPIES)
    blank = "0" * (len(_RATES) * _COPIES * 4)
    a, b = (np.frombuffer(bytes.fromhex("".join(x or blank for x in side)), ">u2").reshape(shape) for side in (one, other))
    held, equal = ((a > 0) | (b > 0)).sum(axis=2), ((a > 0) & (a == b)).sum(axis=2)
    # Lexicons so thin that some miss both texts hold about one term each: their hashes are equal as
    # often as the texts share a term. Short texts may have too few of those.
    thin = np.where(held < _COPIES, held, 0)
    thin *= (thin.sum(axis=1) >= 4)[:, None]
    used = np.where(thin.any(axis=1)[:, None], thin, held)
    share = np.where(used > 0, equal, 0).sum(axis=1) / np.maximum(1, used.sum(axis=1))
    return np.where((a == b).all(axis=(1, 2)), 1.0, share)


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of terms that two texts have in common, from 0 to 1; 1 for equal fingerprints.

    A null fingerprint is that of an empty text.
    """

    def compute(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(alike(a.to_pylist(), b.to_pylist()), pa.float64())

    return F.arrow_udf(compute, "double")(one, other)
