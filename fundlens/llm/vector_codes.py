"""Compresses vectors to a few bytes: each part of a vector is replaced by its nearest codebook entry.

Codebooks are learned by k-means over integers, so results are the same on
every run and cluster. The nearest entry is found with few distance
evaluations (LAESA): the distances from every part to some fixed pivots are
computed once and stored. In each round the distances from the pivots to the
current entries give a lower bound for every part and entry, as two points
lie at least as far apart as their distances to any pivot differ. Entries are
tried in the order of that bound, until it exceeds the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.vectors import complete_vectors, floors
from fundlens.sources.store import materialize

PIVOTS = 12
# Vectors whose bounds are held at once.
_ROWS = 2048


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances between all ``points`` and ``others``, as floating-point numbers."""
    a, b = points.astype(np.float64), others.astype(np.float64)
    return np.stack([np.sqrt(((a - x) ** 2).sum(axis=1)) for x in b], axis=1)


def choose_pivots(entries: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` of the entries that lie far apart: each next one is the farthest from those before it."""
    chosen = [0]
    nearest = _distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(n, len(entries)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each point's nearest entry (the lowest of a tie) and its squared distance, exactly.

    ``to_pivots`` holds the distances from each point to ``pivots``.
    """
    entry_to_pivots = _distances(entries, pivots).astype(np.float32)
    index = np.empty(len(points), np.int64)
    squared = np.empty(len(points), points.dtype if points.dtype == entries.dtype else object)
    for at in range(0, len(points), _ROWS):
        some = slice(at, at + _ROWS)
        index[some], squared[some] = _nearest(points[some], to_pivots[some], entries, entry_to_pivots)
    return index, squared


def _nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, entry_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.zeros((len(points), len(entries)), np.float32)
    for p in range(to_pivots.shape[1]):
        np.maximum(bounds, np.abs(to_pivots[:, p, None] - entry_to_pivots[None, :, p]), out=bounds)
    order = np.argsort(bounds, axis=1)
    bounds = np.take_along_axis(bounds, order, axis=1)
    # Stored distances are rounded, so an entry is only passed over if its bound is larger by more than that.
    slack = 1e-6 * (to_pivots.max(axis=1) + entry_to_pivots.max())
    index, squared = order[:, 0], ((points - entries[order[:, 0]]) ** 2).sum(axis=1)
    open_, at, width = np.arange(len(points)), 1, 7
    while at < len(entries):
        open_ = open_[bounds[open_, at] <= np.sqrt(squared[open_].astype(np.float64)) + slack[open_]]
        if not len(open_):
            break
        tried = order[open_, at : at + width]
        apart = entries.take(tried, axis=0) - points[open_, None, :]
        found = np.einsum("ijk,ijk->ij", apart, apart)
        least = found.min(axis=1)
        lowest = np.where(found == least[:, None], tried, len(entries)).min(axis=1)
        better = (least < squared[open_]) | ((least == squared[open_]) & (lowest < index[open_]))
        index[open_[better]], squared[open_[better]] = lowest[better], least[better]
        at, width = at + width, 8
    return index, squared


def _cut(values: np.ndarray, parts: int) -> np.ndarray:
    """Values by part, vector and position."""
    return values.reshape(len(values), parts, -1).swapaxes(0, 1)


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", carried: Sequence[str] = (), parts: int = 4, size: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) that they refer to.

    The codes have the columns ``id_col``, those ``carried``, ``code`` (one
    byte per part) and ``error`` (the squared distance between the scaled
    vector and what its code stands for). Codebooks start as the parts of the
    ``size`` (at most 256) vectors with the smallest ids; ``rounds`` times they
    become the means of the parts nearest to them, rounded down. Entries
    that no part is nearest to stay as they are.

    Null vectors, vectors with a null, NaN or infinite component and those
    of another length than most are left out. With fewer vectors than
    ``size`` there are as many entries as vectors; without any the result is
    empty. Rows with equal ids each count, in the order of their vectors; a
    null id comes last. The vectors' length must be a multiple of ``parts``.

    Each round reads the stored vectors once and returns sums per entry, whose
    number does not depend on the data.
    """
    columns = [id_col, *carried]
    rows, length = complete_vectors(vectors.select(F.struct(*columns).alias("row"), F.col(vector_col).alias("vector")), "vector")
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = rows.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "vector").limit(size).select("vector").toArrow()["vector"].combine_chunks()
    books = _cut(floors(first, scale, length), parts) if length else np.zeros((parts, 0, 0), np.int64)
    pivots = [choose_pivots(book) for book in books] if length else []

    def to_pivots(batch: pa.Array) -> pa.Array:
        found = [_distances(values, fixed) for values, fixed in zip(_cut(floors(batch, scale, length), parts), pivots, strict=True)]
        together = np.concatenate(found, axis=1).astype(np.float32)
        return pa.ListArray.from_arrays(np.arange(0, together.size + 1, together.shape[1], dtype=np.int32), together.ravel())

    stored = materialize(rows.withColumn("to_pivots", F.arrow_udf(to_pivots, "array<float>")("vector")), "vector_parts")
    for _ in range(rounds if length else 0):
        books = _moved(stored, books, pivots, scale)

    def encode(vector: pa.Array, distances: pa.Array) -> pa.Array:
        found = list(_assigned(vector, distances, books, pivots, scale))
        codes = np.stack([index for _, index, _ in found], axis=1).astype(np.uint8)
        error = sum(squared for _, _, squared in found)
        return pa.StructArray.from_arrays([pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(error.tolist(), pa.int64())], ["code", "error"])

    coded = stored.select("row", F.arrow_udf(encode, "code binary, error long").asNondeterministic()("vector", "to_pivots").alias("found"))
    return coded.select("row.*", "found.code", "found.error"), books


def _assigned(vector: pa.Array, distances: pa.Array, books: np.ndarray, pivots: list[np.ndarray], scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part its values, nearest entries and squared distances."""
    parts, _, width = books.shape
    stored = distances.flatten().to_numpy(zero_copy_only=False).reshape(len(vector), -1)
    from_each = np.split(stored, np.cumsum([len(fixed) for fixed in pivots])[:-1], axis=1)
    for values, to_pivots, book, fixed in zip(_cut(floors(vector, scale, parts * width), parts), from_each, books, pivots, strict=True):
        yield values, *nearest_entries(values, to_pivots, book, fixed)


def _moved(stored: DataFrame, books: np.ndarray, pivots: list[np.ndarray], scale: int) -> np.ndarray:
    """The codebooks after one round: means of the nearest parts, rounded down."""
    parts, size, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, object), np.zeros((parts, size), np.int64)
        for batch in batches:
            for part, (values, index, _) in enumerate(_assigned(batch.column(0), batch.column(1), books, pivots, scale)):
                own = np.zeros((size, width), values.dtype)
                np.add.at(own, index, values)
                sums[part] += own
                counts[part] += np.bincount(index, minlength=size)
        part, entry = np.nonzero(counts)
        place = np.tile(np.arange(width), len(part))
        yield pa.RecordBatch.from_arrays(
            [
                *(pa.array(np.repeat(x, width).astype(np.int32)) for x in (part, entry)),
                pa.array(place.astype(np.int32)),
                pa.array(sums[part, entry].ravel().tolist(), pa.decimal128(38, 0)),
                pa.array(np.repeat(counts[part, entry], width)),
            ],
            ["part", "entry", "place", "total", "n"],
        )

    found = stored.select("vector", "to_pivots").mapInArrow(add_up, "part int, entry int, place int, total decimal(38,0), n long")
    moved = books.astype(object)
    for part, entry, place, total, n in found.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")).collect():
        moved[part, entry, place] = int(total) // n
    return moved.astype(np.int64) if np.abs(moved).max() < 2**26 else moved
