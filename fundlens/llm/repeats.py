"""Removes passages that occur more than once, exactly, wherever they stand.

A passage is repeated if its first ``length`` bytes start anywhere else too.
Those are the groups of equal suffixes that a suffix array shows, ordered by
their first ``length`` bytes only. No suffixes are sorted to find them: windows
of ``length`` bytes are grouped by hashes of what they hold, called digits
here, and what stands alone is dropped:

1. The first digit is a short string inside the window, the one with the
   smallest hash. Windows that begin next to each other mostly share it, so
   they travel as one run, and equal windows have it at the same place.
   A run whose digit occurs nowhere else is done.
2. The second digit is all that the run's windows cover. Equal runs are
   repeated as a whole, as within copies and long common passages.
3. Only runs at the borders of a repeated passage are left. Their windows are
   compared one by one with those of runs with the same first digit. Where many
   different runs share a digit, as around a line that many texts hold, each
   window is dealt by all its bytes instead, so the runs never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.words import mix
from fundlens.sources.store import materialize

#: Bytes of the first digit; at most ``length``.
_DIGIT = 64
_PLACE_BITS = 30
_SLICE_BYTES = 4_000_000
_BASE = 0x5851F42D4C957F2D
_BYTE_KEYS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_RUN, _SPAN = 0, 2
#: Different runs with the same first digit that are compared in one task; more are dealt on window by window.
_CROWD = 5_000


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    up, down = np.full(1 << bits, _BASE, np.uint64), np.full(1 << bits, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class ByteHashes:
    """64-bit hashes of all substrings of some bytes, each from two running sums."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _powers(max(16, (len(data) + 1).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[data] * self.up[: len(data)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each place on."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])


def window_runs(hashes: ByteHashes, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts that share their first digit: first start, last start and the digit's hash.

    ``bounds`` cuts the bytes into texts; windows stay within a text.
    """
    none = np.zeros(0, np.int64)
    if bounds[-1] < length:
        return none, none, none.astype(np.uint64)
    size = min(_DIGIT, length)
    digits = hashes.windows(size)
    # The smallest hash within the window; of equal ones the first.
    low = (digits & np.uint64(2**64 - 2**_PLACE_BITS)) | np.arange(len(digits), dtype=np.uint64)
    width, seen = length - size + 1, 1
    while 2 * seen <= width:
        low = np.minimum(low[: len(low) - seen], low[seen:])
        seen *= 2
    if seen < width:
        low = np.minimum(low[: len(low) - (width - seen)], low[width - seen :])
    place = (low & np.uint64(2**_PLACE_BITS - 1)).astype(np.int64)
    begins, ends = bounds[:-1], bounds[1:]
    fits = ends - begins >= length
    begins, lasts = begins[fits], (ends - length)[fits]
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    new[begins] = True
    new[np.minimum(lasts + 1, len(new) - 1)] |= lasts + 1 < len(new)
    start = np.flatnonzero(new)
    stop = np.append(start[1:], len(new)) - 1
    own = np.searchsorted(begins, start, side="right") - 1
    inside = (own >= 0) & (start <= lasts[own]) if len(begins) else np.zeros(len(start), bool)
    return start[inside], stop[inside], digits[place[start[inside]]]


def _joined(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins spans of the same owner that overlap or touch; spans come in order."""
    if not len(start):
        return owner, start, end
    new = np.ones(len(start), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return owner[first], start[first], np.maximum.reduceat(end, first)


def _first_digits(length: int, crowded: np.ndarray | None = None):
    """Per task: all runs, one for each different content; what repeats within a slice is reported right away.

    With ``crowded``, only runs with one of those first digits count. Each of
    their windows is then a run of its own, and all its bytes are its digit.
    """
    names = ["digit", "content", "key", "start", "size", "kind"]
    most = _SLICE_BYTES if crowded is None else _SLICE_BYTES // 4

    def of_slice(keys: list[int], texts: list[bytes]) -> pa.RecordBatch:
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        hashes = ByteHashes(np.frombuffer(b"".join(texts), np.uint8))
        start, last, digit = window_runs(hashes, bounds, length)
        if crowded is not None:
            chosen = np.isin(digit, crowded)
            first, counts = start[chosen], (last - start)[chosen] + 1
            start = last = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        content = hashes.between(start, last + length)
        if crowded is not None:
            digit = content
        text = np.searchsorted(bounds, start, side="right") - 1
        _, first, which, count = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
        repeated = count[which] > 1
        owner, begin, end = _joined(text[repeated], start[repeated], (last + length)[repeated])
        keys_of = np.array(keys, np.int64)
        own = text[first]
        columns = (
            np.concatenate([digit[first], mix(keys_of[owner].view(np.uint64) + begin.astype(np.uint64))]).view(np.int64),
            np.concatenate([content[first].view(np.int64), np.zeros(len(owner), np.int64)]),
            np.concatenate([keys_of[own], keys_of[owner]]),
            np.concatenate([start[first] - bounds[own], begin - bounds[owner]]).astype(np.int32),
            np.concatenate([(last - start)[first] + length, end - begin]).astype(np.int32),
            np.concatenate([_RUN + (count > 1), np.full(len(owner), _SPAN)]).astype(np.int8),
        )
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int] = []
        texts: list[bytes] = []
        size = 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                if len(text) < length:
                    continue
                if texts and size + len(text) > most:
                    yield of_slice(keys, texts)
                    keys, texts, size = [], [], 0
                keys.append(key)
                texts.append(text)
                size += len(text)
        if texts:
            yield of_slice(keys, texts)

    return run


def _groups(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.Table]:
    """Cuts a stream that is sorted by its first column into tables of at least ``enough`` rows that part no group."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size < enough or not len(batch):
            continue
        table = pa.Table.from_batches(held)
        key = table.column(0).to_numpy()
        done = int(np.searchsorted(key, key[-1]))
        if done:
            yield table.slice(0, done)
            held = table.slice(done).combine_chunks().to_batches()
        size = sum(len(b) for b in held)
    if size:
        yield pa.Table.from_batches(held)


def _second_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports runs whose whole content is repeated, and passes on one run of each content that shares its first digit only.

    Rows come sorted by digit and content, so their neighbours decide and no
    digit is held as a whole. What a task's first and last digit have in other
    tasks is unknown; their runs are passed on in any case.
    """
    names = ["digit", "key", "start", "size", "open"]
    lowest, known = None, 0
    held: list[np.ndarray] = []

    def judged(rows: list[np.ndarray], ends: bool) -> pa.RecordBatch:
        digit, content, key, start, size, kind = rows
        new_digit = np.ones(len(digit) + 1, bool)
        new_digit[1:-1] = digit[1:] != digit[:-1]
        new_content = new_digit.copy()
        new_content[1:-1] |= content[1:] != content[:-1]
        begun = np.maximum.accumulate(np.where(new_digit[:-1], np.arange(len(digit)), 0))
        whole = (kind == _RUN) & ~(new_content[:-1] & new_content[1:])
        # The last run of a content stands for it.
        is_open = new_content[1:] & ((content != content[begun]) | ~new_digit[1:] | (digit == lowest))
        is_open[-1] = ends
        whole[-1] &= ends
        # Rows from the batch before are there for comparison only, and the last row waits for the next one.
        whole[:known] = is_open[:known] = False
        found = np.concatenate([np.flatnonzero(whole), np.flatnonzero(is_open)])
        opened = np.arange(len(found)) >= whole.sum()
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (digit[found], key[found], start[found], size[found], opened)], names)

    for batch in batches:
        columns = [batch.column(k).to_numpy() for k in range(6)]
        spans = columns[5] == _SPAN
        digit, _, key, start, size, _ = (x[spans] for x in columns)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (digit, key, start, size, np.zeros(len(key), bool))], names)
        rows = [x[~spans] for x in columns]
        if not len(rows[0]):
            continue
        if held:
            rows = [np.concatenate(pair) for pair in zip(held, rows, strict=True)]
        else:
            lowest = rows[0][0]
        yield judged(rows, False)
        # Kept: the first row of the last digit, the last row and the one before it.
        last = len(rows[0]) - 1
        begun = int(np.searchsorted(rows[0], rows[0][-1]))
        kept = sorted({begun, max(begun, last - 1), last})
        held, known = [x[kept] for x in rows], len(kept) - 1
    if held:
        yield judged(held, True)


def _last_digits(length: int):
    """Compares the windows of runs with the same first digit; reports the spans that repeated ones cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 5_000):
            digit, key, start = (table.column(k).to_numpy() for k in range(3))
            texts = table.column(3).to_pylist()
            ends = np.cumsum([len(t) for t in texts])
            begins = ends - [len(t) for t in texts]
            hashes = ByteHashes(np.frombuffer(b"".join(texts), np.uint8))
            counts = ends - begins - length + 1
            row = np.repeat(np.arange(len(texts)), counts)
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at = begins[row] + place
            windows = hashes.between(at, at + length) ^ mix(digit.view(np.uint64))[row]
            _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
            repeated = count[which] > 1
            row, begin = row[repeated], place[repeated]
            row, begin, end = _joined(row, begin, begin + length)
            yield pa.RecordBatch.from_arrays([pa.array(key[row]), pa.array((start[row] + begin).astype(np.int32)), pa.array((end - begin).astype(np.int32))], ["key", "start", "size"])

    return run


def _cut_runs(key: np.ndarray, texts: pa.Array, runs: pa.Array) -> pa.RecordBatch:
    digits, keys, starts, pieces = [], [], [], []
    for own, text, found in zip(key, texts, runs.to_pylist(), strict=True):
        text = text.as_py()
        for one in found:
            digits.append(one["digit"])
            keys.append(own)
            starts.append(one["start"])
            pieces.append(text[one["start"] : one["start"] + one["size"]])
    return pa.RecordBatch.from_arrays([pa.array(digits, pa.int64()), pa.array(keys, pa.int64()), pa.array(starts, pa.int32()), pa.array(pieces, pa.binary())], ["digit", "key", "start", "piece"])


def _run_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _cut_runs(batch.column(0).to_numpy(), batch.column(1), batch.column(2))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, found in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            text = text.as_py()
            parts, done, runs, gone = [], 0, 0, 0
            for one in sorted(found or [], key=lambda x: x["start"]):
                start, end = one["start"], one["start"] + one["size"]
                if start > done or not runs:
                    parts.append(text[done:start])
                    runs += 1
                    gone += end - start
                    done = end
                elif end > done:
                    gone += end - done
                    done = end
            parts.append(text[done:])
            kept.append(b"".join(parts))
            removed.append(gone)
            spans.append(runs)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["id", "kept", "n_removed", "n_spans"])


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Removes every byte that lies in a string of ``length`` bytes which starts at least twice in all texts.

    Returns one row per row of ``df``: its id, ``kept`` (the bytes that remain,
    joined), ``n_removed`` and ``n_spans`` (the number of separate stretches
    removed). All occurrences go, the first one too. Texts are judged as they
    are, in UTF-8; a repeated string never reaches over the end of a text, and
    a null text is empty. Repeated rows repeat each other's text. Strings are
    told apart by 64-bit hashes. Other columns are not read.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # Tells rows apart that share an id; rows that are equal in both have the same result.
    texts = df.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col).cast("string"), text).alias("key"), text.alias("text"))

    dealt_schema, found_schema = "digit long, content long, key long, start int, size int, kind byte", "digit long, key long, start int, size int, open boolean"
    # By range, a digit with many different runs takes several tasks.
    dealt = texts.select("key", "text").mapInArrow(_first_digits(length), dealt_schema)
    sorted_runs = dealt.repartitionByRange("digit", "content").sortWithinPartitions("digit", "content")
    found = materialize(sorted_runs.mapInArrow(_second_digits, found_schema), "repeated_runs")
    spans, open_runs = found.where("not open").select("key", "start", "size"), found.where("open")

    crowded = open_runs.groupBy("digit").count().where(F.col("count") > _CROWD).select("digit").toPandas()
    if len(crowded):
        digits = crowded["digit"].to_numpy(np.int64)
        windows = texts.select("key", "text").mapInArrow(_first_digits(length, digits.view(np.uint64)), dealt_schema)
        windows = windows.repartition("digit").sortWithinPartitions("digit", "content").mapInArrow(_second_digits, found_schema)
        spans = spans.union(windows.where("not open").select("key", "start", "size"))
        open_runs = open_runs.join(F.broadcast(df.sparkSession.createDataFrame(crowded, "digit long")), "digit", "left_anti")

    runs = open_runs.groupBy("key").agg(F.collect_list(F.struct("digit", "start", "size")).alias("runs"))
    pieces = texts.select("key", "text").join(runs, "key").select("key", "text", "runs")
    pieces = pieces.mapInArrow(_run_texts, "digit long, key long, start int, piece binary")
    edges = pieces.repartition("digit").sortWithinPartitions("digit").mapInArrow(_last_digits(length), "key long, start int, size int")

    spans = spans.union(edges).groupBy("key").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    result = texts.join(spans, "key", "left").select("id", "text", "spans").mapInArrow(_without, f"id {id_type}, kept binary, n_removed long, n_spans long")
    return result.withColumnRenamed("id", id_col)
