"""Exact search for the vectors with the highest inner products, over a bit-sliced index.

The index keeps blocks of vectors by column: for each component, one bitmap
per binary digit of its quantised value, with one bit per vector. A query's
inner products with a whole block are sums of such bitmaps, shifted by the
digits of the query's components, and are added with bitwise operations. The
result is bit-sliced too: going through it from the most significant slice
down finds the k-th highest sum and then all rows that quantisation leaves
within reach of it. Only those rows are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.vectors import complete_vectors, floors
from fundlens.sources.store import materialize

#: Vectors in a block at most, and queries that go through the index together.
BLOCK_ROWS, QUERIES = 32_768, 4096
# Binary digits of a quantised component, with its sign.
_DIGITS = 6
_LOW, _HIGH = -(2 ** (_DIGITS - 1)), 2 ** (_DIGITS - 1) - 1
# A block's quantisation is so fine that this share of its vectors has all components in range.
_IN_RANGE = 0.99


def _bitmap(rows: np.ndarray) -> np.ndarray:
    """Truth values along the last axis as 64-bit words."""
    packed = np.packbits(rows, axis=-1, bitorder="little")
    spare = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, spare)])).view(np.uint64)


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


@dataclass(frozen=True)
class Block:
    """Vectors with the bitmaps of their quantised components.

    ``slices[0]`` holds the digits of ``(value >> shift) - _LOW`` by
    component, lowest digit first, ``slices[1]`` their complements.
    ``radius`` bounds the length of what quantisation took from a vector.
    Vectors out of range are not in ``sliced``.
    """

    ids: np.ndarray
    values: np.ndarray
    shift: int
    radius: float
    sliced: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> Block:
        reach = np.maximum(values.max(axis=1), -values.min(axis=1) - 1)  # value >> s is in range where reach >> s is
        shift = int(np.sort(reach)[math.ceil(_IN_RANGE * len(reach)) - 1] // (_HIGH + 1)).bit_length()
        high = values >> shift
        inside = ((high >= _LOW) & (high <= _HIGH)).all(axis=1)
        lost = (values - (high << shift))[inside].astype(np.float64) - (2**shift - 1) / 2
        digits = np.where(inside[:, None], high - _LOW, 0).astype(np.uint8).T
        bits = (digits[:, None, :] >> np.arange(_DIGITS, dtype=np.uint8)[None, :, None]) & 1
        slices = np.stack([_bitmap(bits), _bitmap(1 - bits)])
        return cls(ids, values, shift, float(np.sqrt((lost**2).sum(axis=1)).max(initial=0)), _bitmap(inside), slices)


def add_slices(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Adds numbers given by their bitmaps: ``columns[i]`` has all bitmaps that count 2**i.

    Three bitmaps of one value become one of that value and one of the next
    (a full adder for 64 rows in each word) until each value has one left.
    """
    total, carried = [], columns[0][:0]
    while len(total) < len(columns) or len(carried):
        level = np.concatenate([columns[len(total)], carried]) if len(total) < len(columns) else carried
        carries = []
        while len(level) > 1:
            third = max(1, len(level) // 3)
            a, b = level[:third], level[third : 2 * third]
            either, both = a ^ b, a & b
            if len(level) > 2:
                c = level[2 * third : 3 * third]
                both |= either & c
                either ^= c
            carries.append(both)
            level = np.concatenate([either, level[3 * third :]])
        total.append(level[0] if len(level) else np.zeros(columns[0].shape[1], np.uint64))
        carried = np.concatenate(carries) if carries else columns[0][:0]
    return total


def kth_highest(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th highest of the sums of ``rows``; 0 if there are fewer."""
    value = 0
    for place in range(len(total) - 1, -1, -1):
        ones = rows & total[place]
        n = _count(ones)
        if n >= k:
            rows, value = ones, value | 1 << place
        else:
            rows, k = rows & ~total[place], k - n
    return value


def at_least(total: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """Those of ``rows`` whose sum is ``value`` or more."""
    if value <= 0:
        return rows
    if value >> len(total):
        return np.zeros_like(rows)
    above, level = np.zeros_like(rows), rows
    for place in range(len(total) - 1, -1, -1):
        if value >> place & 1:
            level = level & total[place]
        else:
            above = above | level & total[place]
            level = level & ~total[place]
    return above | level


class Query:
    """A query vector as a plan for adding slices, and the best rows found so far."""

    def __init__(self, name: int, values: np.ndarray, k: int):
        self.name, self.values, self.k = name, values, k
        self.best: list[tuple[int, int]] = []  # (-score, id)
        size = np.abs(values)
        self.length = math.sqrt(sum(int(v) ** 2 for v in values))
        digits = int(size.max()).bit_length()
        component, place = np.nonzero((size[:, None] >> np.arange(digits)) & 1)
        component, own = np.repeat(component, _DIGITS), np.tile(np.arange(_DIGITS), len(component))
        weight = np.repeat(place, _DIGITS) + own
        negative = (values < 0).astype(np.int64)[component]
        self.chosen = [(negative[at], component[at], own[at]) for at in (np.flatnonzero(weight == w) for w in range(digits + _DIGITS - 1))]
        # The sum of slices exceeds that of the products by this much.
        self.offset = (2**_DIGITS - 1) * int(size[values < 0].sum()) + _LOW * -int(values.sum())

    def search(self, block: Block) -> None:
        """Adds the block's best rows, other than those with the query's own id."""
        own = block.ids == self.name
        rows = block.sliced & ~_bitmap(own)
        total = add_slices([block.slices[at] for at in self.chosen])
        # Twice the product of a row with sum t is 2 * step * t + middle, give or take 2 * reach: whole numbers throughout.
        step = 2**block.shift
        middle = (step - 1) * int(self.values.sum()) - 2 * step * self.offset
        reach = math.ceil(self.length * block.radius * (1 + 1e-9)) + 1
        limits = [-2 * self.best[-1][0]] if len(self.best) == self.k else []
        if _count(rows) >= self.k:
            limits.append(2 * step * kth_highest(total, rows, self.k) + middle - 2 * reach)
        if limits:
            rows = at_least(total, rows, -((middle + 2 * reach - max(limits)) // (2 * step)))
        inside = np.unpackbits((rows | ~block.sliced).view(np.uint8), count=len(own), bitorder="little").astype(bool)
        near = np.flatnonzero(inside & ~own)
        scores = block.values[near] @ self.values
        self.best = sorted(self.best + list(zip((-scores).tolist(), block.ids[near].tolist(), strict=True)))[: self.k]


def build_index(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """Stores ``vectors`` (``id``, ``vector``) in blocks with their bitmaps, and returns that table."""
    kind = vectors.schema["vector"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                held.append(batch.slice(at, BLOCK_ROWS))
                if sum(map(len, held)) >= BLOCK_ROWS:
                    yield block(held)
                    held = []
        if held:
            yield block(held)

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, rows = (pa.concat_arrays([x.column(c) for x in held]) for c in (0, 1))
        made = Block.of(ids.to_numpy(), floors(rows, scale, length))
        columns = [pa.ListArray.from_arrays([0, len(x)], x) for x in (ids, rows)]
        columns += [pa.array([x]) for x in (made.shift, made.radius, made.sliced.tobytes(), made.slices.tobytes())]
        return pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "shift", "radius", "sliced", "slices"])

    # Many blocks keep all cores busy, large ones make each bitwise operation worth its call.
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, 2 * vectors.count() // BLOCK_ROWS)
    blocks = vectors.repartition(tasks, "id").mapInArrow(build, f"ids array<long>, vectors array<{kind}>, shift long, radius double, sliced binary, slices binary")
    return materialize(blocks, "vector_slices")


def _read(batch: pa.RecordBatch, length: int, scale: int) -> Iterator[Block]:
    for row in range(len(batch)):
        ids, vectors, shift, radius, sliced, slices = (column[row] for column in batch.columns)
        words = np.frombuffer(sliced.as_buffer(), np.uint64)
        bitmaps = np.frombuffer(slices.as_buffer(), np.uint64).reshape(2, length, _DIGITS, len(words))
        yield Block(ids.values.to_numpy(), floors(vectors.values, scale, length), shift.as_py(), radius.as_py(), words, bitmaps)


def highest_products(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner products with each query: ``query_id``, ``rank``, ``id`` and ``score``.

    Components count as ``floor(scale * x)``, so scores are integers and
    exact; equal scores are ranked by id. ``queries`` has the same columns as
    ``vectors``; vectors with the id of the query are not compared with it.

    Null vectors, vectors with a null, NaN or infinite component, those of
    another length than most and rows without an id take no part. Of several
    queries with one id the one with the lowest vector counts; of several
    vectors with one id each is ranked. A query with fewer than ``k`` others
    gets all of them, and without any vectors the result is empty.

    Queries go through the index in groups of about ``QUERIES``, so what a task
    holds does not grow with the tables.
    """

    def named(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))

    rows, length = complete_vectors(named(vectors), "vector")
    if not length:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    index = build_index(rows, length, scale)
    asked, _ = complete_vectors(named(queries), "vector", length)
    asked = materialize(asked.groupBy("id").agg(F.min("vector").alias("vector")), "vector_queries")
    groups = asked.count() // QUERIES + 1
    found = [_ranked(index, asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group), length, k, scale) for group in range(groups)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _ranked(index: DataFrame, queries: DataFrame, length: int, k: int, scale: int) -> DataFrame:
    """The best rows for a group of queries that fits a task's memory."""
    asked = queries.toArrow()
    names, values = asked["id"].to_numpy(), floors(asked["vector"].combine_chunks(), scale, length)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = [Query(int(name), row, k) for name, row in zip(names, values, strict=True)]
        for batch in batches:
            for block in _read(batch, length, scale):
                for plan in plans:
                    plan.search(block)
        found = [(plan.name, name, -score) for plan in plans for score, name in plan.best]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = index.mapInArrow(search, "query_id long, id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return materialize(best.select("query_id", "rank", "id", "score"), "highest_products")
