"""SimHash near-duplicate groups by the generalised pigeonhole principle.

Texts are linked if their 64-bit fingerprints differ in few bits. Bits that
vary together are put into the same partition, and every partition gets a
threshold of its own: if the thresholds plus one add up to more than the
allowed distance, two linked fingerprints are within the threshold of at least
one partition. A dynamic program picks the thresholds with the least estimated
work; fingerprints meet where a partition's bits, or those bits with a few
flipped, are equal, and are compared in full there.

Equal fingerprints are one row from the start, and where many fingerprints
meet only as many links leave as it takes to hold the group together, so a
group of copies costs about its size and never its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.components import component_of
from fundlens.llm.words import released
from fundlens.sources.store import materialize

BITS = 64


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text; see :func:`simhash_of`."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(x), 42) for x in zip(*(words[i : len(words) - width + 1 + i] for i in range(width)), strict=True)), np.uint64, len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_of(text: Column | str, shingle: int = 4) -> Column:
    """The fingerprint of each whole text as a long.

    Letters A-Z are lower-cased and words are what stands between ASCII white
    space. Every run of ``shingle`` words, repeats included, is hashed with
    XXH64 (seed 42); a shorter text is one run. A bit is set if it is set in
    more than half of the hashes. A text without words, or a null, has
    fingerprint 0.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in released(batches):
            found = np.array([simhash(text.as_py(), shingle) for text in batch], np.uint64)
            yield pa.array(found.view(np.int64))

    return F.arrow_udf(compute, "long").asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, in how many both are set.

    Tasks count for themselves; 64 x 64 sums reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(np.ascontiguousarray(batch.column(0).to_numpy()).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n += len(bits)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1), pa.int32()), pa.array(np.append(both.ravel(), n).astype(np.int64))], ["cell", "n"])

    cells = fingerprints.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect()
    found = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        found[cell] = n
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def partition_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the bits into equal partitions, each filled with the bits that go along most with its first one."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, found = list(range(BITS)), []
    for k in range(parts, 0, -1):
        size = len(left) // k
        # The most even bit left starts the next partition.
        group = [max(left, key=lambda b: spread[b])]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        found.append(sorted(group))
    return found


def _chance_within(share: np.ndarray) -> np.ndarray:
    """The chance that two fingerprints differ in at most 0, 1, 2, ... of these bits."""
    exactly = np.array([1.0])
    for p in share:
        differ = 2 * p * (1 - p)
        exactly = np.convolve(exactly, [1 - differ, differ])
    return np.cumsum(exactly)


def plan_probes(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Partitions and their thresholds with the least estimated work; a partition that is not needed is left out.

    Work is the number of rows that are sent to meet plus the pairs compared
    where they meet, which costs about a two-hundredth of a row each.
    """
    share = np.diag(both) / max(n, 1)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = partition_bits(n, both, parts)
        cost = []
        for group in groups:
            chance = _chance_within(share[group])
            sent = [sum(comb(len(group), i) for i in range(t + 1)) for t in range(distance + 1)]
            cost.append([0.0] + [n * sent[t] + n * n / 2 * chance[min(t, len(group))] * sent[t] / 200 for t in range(distance + 1)])
        # reached[k]: the least work by which the thresholds so far, plus one each, add up to k.
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for own in cost:
            after: dict[int, tuple[float, list[int]]] = {}
            for total, (work, chosen) in reached.items():
                for plus, more in enumerate(own):
                    k = min(total + plus, distance + 1)
                    if k not in after or work + more < after[k][0]:
                        after[k] = (work + more, [*chosen, plus - 1])
            reached = after
        work, chosen = reached[distance + 1]
        if work < best[0]:
            best = (work, [(g, t) for g, t in zip(groups, chosen, strict=True) if t >= 0])
    return best[1]


def _meeting_keys(values: np.ndarray, plan: list[tuple[list[int], int]]) -> Iterator[np.ndarray]:
    """For each partition and each way to flip up to its threshold of bits: the keys under which fingerprints meet."""
    for number, (group, threshold) in enumerate(plan):
        mask = np.uint64(sum(1 << b for b in group))
        for flips in range(threshold + 1):
            for chosen in combinations(group, flips):
                flipped = np.uint64(sum(1 << b for b in chosen))
                # Mixed, so that keys of different partitions differ and spread evenly.
                keys = ((values & mask) ^ flipped) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number * 0xC2B2AE3D27D4EB4F % 2**64)
                yield keys ^ (keys >> np.uint64(31))


def _spanning_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together what is linked among ``values``: one less than each group has members.

    Members are reached from one another; each is compared only with those not
    reached yet, so one large group of near copies takes few rounds.
    """
    one, other = [], []
    left = values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                found = left[near]
                left = left[~near]
                one.append(np.full(len(found), at))
                other.append(found)
                queue.extend(found)
    none = np.zeros(0, np.uint64)
    return (np.concatenate(one), np.concatenate(other)) if one else (none, none)


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all distinct fingerprints at ``distance`` or fewer differing bits.

    ``fingerprints`` has one long column without repeats. Every group that is
    linked directly or over others is connected by the pairs returned; pairs
    that would only repeat a connection within one meeting place are left out.
    """
    n, both = bit_statistics(fingerprints)
    plan = plan_probes(n, both, distance)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy()).view(np.uint64)
            for keys in _meeting_keys(values, plan):
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(values.view(np.int64))], ["key", "fingerprint"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            values = values.view(np.uint64)
            cuts = np.flatnonzero(np.diff(keys)) + 1
            begins, ends = np.append(0, cuts), np.append(cuts, len(keys))
            # Two at one place are the common case: compared all at once.
            pairs = begins[ends - begins == 2]
            near = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance
            found = [(values[pairs][near], values[pairs + 1][near])]
            found += [_spanning_links(np.unique(values[b:e]), distance) for b, e in zip(begins, ends, strict=True) if e - b > 2]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[k] for f in found]).view(np.int64)) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            held_keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
            held = np.concatenate([held, batch.column(1).to_numpy()])
            # What stands under the last key may go on in the next batch.
            done = np.searchsorted(held_keys, held_keys[-1]) if len(held_keys) else 0
            if done:
                yield links(held_keys[:done], held[:done])
                held_keys, held = held_keys[done:], held[done:]
        if len(held_keys):
            yield links(held_keys, held)

    met = fingerprints.mapInArrow(probe, "key long, fingerprint long").repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(meet, "a long, b long").where("a <> b").distinct()


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each row's id, ``fingerprint`` (long) and ``component_id``, the smallest id it is linked to over any number of links.

    Texts are linked if their fingerprints (:func:`simhash_of`) differ in at
    most ``distance`` bits; a text without words has fingerprint 0 and is
    linked like any other. Rows with a null id are returned too and can belong
    to any group, but never name one unless a whole group has no id. Other
    columns of ``df`` are not read.
    """
    hashed = materialize(df.select(F.col(id_col), simhash_of(text_col, shingle).alias("fingerprint")), "simhash")
    lowest = hashed.groupBy("fingerprint").agg(F.min(id_col).alias("_lowest"))
    links = linked_fingerprints(lowest.select("fingerprint"), distance)
    groups = component_of(links)
    named = lowest.join(groups, lowest["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "_lowest", F.coalesce("component", "fingerprint").alias("_group")
    )
    # Only fingerprints that are linked to others need the smallest id of their group.
    linked = named.where(F.col("_group").isNotNull()).groupBy("_group").agg(F.min("_lowest").alias("component_id"))
    by_fingerprint = named.join(linked, "_group").select("fingerprint", "component_id")
    return hashed.join(by_fingerprint, "fingerprint", "left").select(id_col, "fingerprint", "component_id")
