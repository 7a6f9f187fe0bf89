"""Each stage of the corpus pipeline, and all of them, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# The usual columns of documents, and some whose names the operators use for their own.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, hash long, words string, component_id long, n_hit int, id string"


def _rows(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text or ""), 5, "w", 6, 7, "i") for i, text, lang in rows], COLUMNS)


def _text(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('klmnrst')}{rng.choice('aeiou')}" for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    """A folder with a benchmark of one long and one short item."""
    spark.createDataFrame([(1, _text(100, 14)), (2, "only four words here"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _kept(found):
    return sorted((-1 if r["doc_id"] is None else r["doc_id"], r["text"] or "") for r in found.collect())


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    a, b, c, d = (_text(k) for k in range(4))
    rows = [(1, a, None), (1, a, None), (2, a, None), (None, a, None), (3, b, None), (3, c, None), (4, c, None), (None, d, None), (5, None, None), (6, "", None), (6, "", None)]
    long = _text(9, 5000)
    rows += [(8, long, None), (9, f"{long} end", None)]
    found = corpus_pipeline.keep_one_of_near_copies(spark, _rows(spark, rows), folder)
    assert found.columns == _rows(spark, []).columns
    assert _kept(found) == sorted([(-1, a), (3, b), (3, c), (-1, d), (5, ""), (8, long)])


def test_only_rows_with_benchmark_passages_go(spark, folder):
    passage = " ".join(_text(100, 14).split()[2:12]).upper()
    rows = [(1, f"{_text(1)} {passage}, {_text(2)}", None), (1, _text(1), None), (None, f"x {passage}", None), (None, _text(3), None), (2, "Only four words -- here!", None), (3, None, None), (3, None, None)]
    found = corpus_pipeline.remove_contaminated(spark, _rows(spark, rows), folder)
    assert _kept(found) == sorted([(1, _text(1)), (-1, _text(3)), (3, ""), (3, "")])


def test_documents_without_language_get_one(spark, folder):
    english, german = "the cat and the dog were in the house with this man ", "der hund und die katze sind nicht in dem haus mit einem mann "
    rows = [(k, (english, german)[k % 2] * 3 + _text(k, 3), ("en", "de")[k % 2]) for k in range(40)]
    rows += [(50, english, None), (51, german * 2000, None), (52, "?! 12", "en"), (53, None, None), (None, german, None), (50, english, None)]
    found = corpus_pipeline.keep_known_languages(spark, _rows(spark, rows), folder)
    assert sorted((r["doc_id"] or 0, r["lang"]) for r in found.where("doc_id >= 50 or doc_id is null").collect()) == [(0, "de"), (50, "en"), (50, "en"), (51, "de")]
    assert found.count() == 44 and found.columns == _rows(spark, []).columns


def test_secrets_are_replaced_in_the_text_only(spark, folder):
    # An invented password.
    rows = [(1, "my password=hunter2hunter2 is safe", None), (None, None, None), (2, "", None)]
    found = corpus_pipeline.redact_secrets(spark, _rows(spark, rows), folder)
    text = found.where("doc_id = 1").first()
    assert "hunter2" not in text["text"] and text["text"].endswith(" is safe") and text["n_chars"] == len(text["text"])
    assert _kept(found.where("doc_id is null or doc_id = 2")) == [(-1, ""), (2, "")]
    assert corpus_pipeline.redact_secrets(spark, _rows(spark, rows).drop("n_chars"), folder).count() == 3


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(k % 9, _text(k % 12), "en") for k in range(30)] + [(None, "?", None)]])
def test_whole_pipeline_packs_what_is_left(spark, folder, rows):
    _rows(spark, rows).write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert sum(r["start"] == 0 for r in found) == (12 if len(rows) > 1 else 0)
