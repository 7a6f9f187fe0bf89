"""Vector codes, vector search and collocations against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from fundlens.llm import jobs, top_k_search
from fundlens.llm.collocations import collocations
from fundlens.llm.collocations_sql import COLLOCATIONS_SQL
from fundlens.llm.top_k_search import Block, Query, add_slices, at_least, highest_products, kth_highest
from fundlens.llm.vector_codes import compress

# Besides the three columns that are read, names that the operators use for their own.
VECTORS = "vec_id long, embedding array<double>, label int, id string, vector string, row string, code string, score long"


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "a", "b", "c", "d", 1) for i, v, label in rows], VECTORS)


def _odd_vectors(seed, n, length):
    """Few different values, so that many distances are tied; repeated rows, and vectors that cannot be used."""
    rng = np.random.default_rng(seed)
    rows = [(int(i), (rng.integers(-3, 4, length) / 64).tolist(), int(i) % 3 or None) for i in rng.permutation(n) + 10]
    rows += [(n + 20, rows[0][1], 1), (n + 21, [5000.25] * length, 2), (n + 22, [-1e12] + [0.0] * (length - 1), 2), rows[5], rows[5]]
    bad = [None, [], [None] + [0.0] * (length - 1), [math.nan] * length, [math.inf] * length, [0.5] * (length + 4)]
    return rows + [(k, v, None) for k, v in enumerate(bad)], rows


def _compressed(rows, parts, size, rounds):
    rows = sorted(rows)
    values = [[[math.floor(1024 * x) for x in v[p * len(v) // parts : (p + 1) * len(v) // parts]] for p in range(parts)] for _, v, _ in rows]
    books = [[list(v[p]) for v in values[:size]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for v in values:
                groups[nearest(v[p], book)[1]].append(v[p])
            for k, members in groups.items():
                book[k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in values]
    return sorted((i, label or 0, bytes(k for _, k in own), sum(d for d, _ in own)) for (i, _, label), own in zip(rows, found, strict=True)), books


@pytest.mark.parametrize("size", [7, 200])
def test_codes_equal_plain_k_means(spark, size):
    everything, usable = _odd_vectors(3, 120, 8)
    usable = [r for r in usable if abs(r[1][0]) < 1e12]  # its squared distance would not fit a long
    everything = [r for r in everything if not (r[1] and r[1][0] == -1e12)]
    codes, books = compress(_vectors(spark, everything), carried=["label"], parts=2, size=size, rounds=3)
    expected, expected_books = _compressed(usable, 2, size, 3)
    assert books.tolist() == expected_books
    assert sorted((r["vec_id"], r["label"] or 0, bytes(r["code"]), r["error"]) for r in codes.collect()) == expected


def test_codes_without_usable_vectors(spark):
    codes, books = compress(_vectors(spark, [(1, None, 1), (2, [math.nan] * 4, 1)]))
    assert codes.collect() == [] and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress(_vectors(spark, [(1, [0.5] * 6, 1)]))


def test_slices_add_and_select():
    rng = np.random.default_rng(4)
    numbers, weights = rng.integers(0, 8, (9, 200)), rng.integers(0, 3, 9)
    columns = [[] for _ in range(5)]
    for row, weight in zip(numbers, weights, strict=True):
        for digit in range(3):
            columns[weight + digit].append(top_k_search._bitmap((row >> digit & 1).astype(bool)))
    total = add_slices([np.array(c, np.uint64).reshape(-1, 4) for c in columns])
    sums = (numbers << weights[:, None]).sum(axis=0)
    every = top_k_search._bitmap(np.ones(200, bool))
    assert [kth_highest(total, every, k) for k in range(1, 201)] == sorted(sums.tolist(), reverse=True)
    for least in (0, 1, int(sums.mean()), int(sums.max()), int(sums.max()) + 1, 10**6):
        assert np.bitwise_count(at_least(total, every, least)).sum() == (sums >= least).sum()


@pytest.mark.parametrize("spread", [1, 90, 5000])
def test_block_search_is_exact(spread):
    rng = np.random.default_rng(spread)
    values = rng.integers(-spread, spread + 1, (700, 12))
    values[::100] *= 50  # out of the block's range
    ids = rng.permutation(700)
    for at in range(0, 700, 50):
        query = Query(int(ids[at]), values[at], 6)
        for half in (slice(0, 300), slice(300, 700)):
            query.search(Block.of(ids[half], values[half]))
        scores = values @ values[at]
        assert query.best == sorted((-int(s), int(i)) for s, i in zip(scores, ids, strict=True) if i != ids[at])[:6]


def _highest(usable, queries, k):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in usable]
    expected = []
    for name, asked in dict(w for w in whole if w[0] in queries).items():
        scored = sorted((-sum(a * b for a, b in zip(asked, v, strict=True)), i) for i, v in whole if i != name)
        expected += [(name, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(expected)


def test_highest_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "QUERIES", 7)
    everything, usable = _odd_vectors(5, 150, 8)
    vectors = _vectors(spark, everything)
    found = highest_products(vectors, vectors.where("vec_id % 6 = 0"), k=4)
    assert sorted(map(tuple, found.collect())) == _highest(usable, {r[0] for r in usable if r[0] % 6 == 0}, 4)


def test_highest_products_with_few_vectors(spark):
    vectors = _vectors(spark, [(1, [0.5, 0.25], 1), (2, [0.5, -0.25], 1), (3, None, 1), (None, [9.0, 9.0], 1)])
    assert [tuple(r) for r in highest_products(vectors, vectors).orderBy("query_id").collect()] == [(1, 1, 2, 128**2 - 64**2), (2, 1, 1, 128**2 - 64**2)]
    assert highest_products(vectors.where("vec_id = 3"), vectors).collect() == []


def test_similar_vectors_and_codes_of_given_table(spark, sf_small):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in jobs.table(spark, sf_small, "embeddings").collect()]
    assert sorted(map(tuple, jobs.similar_vectors(spark, sf_small).collect())) == _highest(rows, {r[0] for r in rows if r[0] % 50 == 0}, 5)
    codes = jobs.vector_codes(spark, sf_small).collect()
    errors = Counter()
    for (_, _, label), row in zip(sorted(rows), sorted(codes), strict=True):
        errors[label] += row["error"]
        assert len(row["code"]) == 8
    assert {r["label_error"] for r in codes} == set(errors.values()) and len({r["codebooks_sha256"] for r in codes}) == 1


PHRASES = "text string, lang string, phrase string, n long, prefix string, next string, rank int"


def _by_sql(rows):
    with duckdb.connect() as db:
        db.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR)")
        db.executemany("INSERT INTO documents VALUES (?, ?)", rows)
        return sorted(db.sql(COLLOCATIONS_SQL).fetchall())


def test_collocations_equal_sql(spark):
    rng = np.random.default_rng(6)
    words = ["Red", "wine", "glaß", "ÉTÉ", "of", "the", " x", "1", "'s"]
    marks = [" ", " ", " ", "\t ", ". ", ",", "\n", "\x0b"]
    rows = [("".join(words[min(int(w), 8)] + marks[rng.integers(8)] for w in rng.geometric(0.3, 60) - 1), ["en", "fr", None][i % 3]) for i in range(150)]
    rows += [("New York City hall " * 40 + ".", "en"), (None, "en"), ("", "de"), (" ,.\n", "de"), ("once", "xx"), ("und so " * 9000, "und")] + [rows[0]] * 40
    found = collocations(spark.createDataFrame([(t, lang, "p", 1, "q", "r", 2) for t, lang in rows], PHRASES))
    got = sorted(map(tuple, found.collect()))
    assert len(got) > 50 and got == _by_sql(rows)


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], PHRASES)).collect() == []
    assert collocations(spark.createDataFrame([(None, None, "", 1, "", "", 1)], PHRASES)).collect() == []


def test_collocations_of_given_table(spark, sf_small):
    documents = [(r["text"], r["lang"]) for r in jobs.table(spark, sf_small, "documents").collect()]
    assert sorted(map(tuple, jobs.frequent_collocations(spark, sf_small).collect())) == _by_sql(documents)
