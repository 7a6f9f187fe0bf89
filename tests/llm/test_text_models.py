"""Language, toxicity, fingerprint and main-text models on small texts made up for the tests."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest

import corpus_pipeline
from fundlens.llm import imatch, language, main_text, toxicity
from fundlens.llm.chain import best_labels, posteriors

ODD_TEXTS = [None, "", " \n\t", "?!", "7", "a", "İ ǅ ß 漢字", "x" * 5000, "word " * 3000]


def _brute(support, moves):
    """Label probabilities and the best labelling from all labellings of one sequence."""
    steps, labels = support.shape
    found, best = np.zeros(support.shape), (-np.inf, None)
    for way in itertools.product(range(labels), repeat=steps):
        score = sum(support[t, k] for t, k in enumerate(way)) + sum(moves[a, b] for a, b in itertools.pairwise(way))
        best = max(best, (score, way))
        for t, k in enumerate(way):
            found[t, k] += np.exp(score)
    return found / found.sum(axis=1, keepdims=True), list(best[1])


def test_forward_backward_and_viterbi_equal_all_labellings():
    rng = np.random.default_rng(0)
    moves = rng.normal(size=(3, 3))
    lengths = np.array([1, 6, 3, 7])
    support = rng.normal(size=(lengths.sum(), 3))
    found, expected = posteriors(support, lengths, moves)
    assert expected.sum() == pytest.approx((lengths - 1).sum(), rel=1e-4)
    for end, n in zip(np.cumsum(lengths), lengths, strict=True):
        exact, best = _brute(support[end - n : end], moves)
        assert np.allclose(found[end - n : end], exact, atol=1e-5)
        assert best_labels(support[end - n : end], moves) == best


def test_long_sequences_are_the_same_in_pieces(monkeypatch):
    rng = np.random.default_rng(1)
    support, moves, lengths = rng.normal(size=(700, 2)), rng.normal(size=(2, 2)), np.array([500, 200])
    cut, cut_moves = posteriors(support, lengths, moves)
    monkeypatch.setattr("fundlens.llm.chain._PIECE", 1000)
    whole, whole_moves = posteriors(support, lengths, moves)
    assert np.allclose(cut, whole, atol=1e-4)
    assert np.allclose(cut_moves, whole_moves, rtol=1e-3)


def _speak(rng, syllables, words=60):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_language_of_new_texts_and_odd_ones():
    rng = random.Random(2)
    tongues = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"]}
    model = language.fit([(_speak(rng, s), name) for name, s in tongues.items() for _ in range(40)])
    texts = [_speak(rng, tongues[name]) for name in ("aa", "bb") * 10]
    names, scores = language.classify(model, texts)
    assert names == ["aa", "bb"] * 10 and min(scores) > 0.8
    mixed, (share,) = language.classify(model, [_speak(rng, tongues["aa"], 60) + " " + _speak(rng, tongues["bb"], 20)])
    assert mixed == ["aa"] and share < 0.9
    names, scores = language.classify(model, ODD_TEXTS)
    assert names[:5] == ["und"] * 5 and all(0 <= s <= 1 for s in scores)
    assert language.classify(language.fit([]), ["text"]) == (["und"], [0.0])


def test_documents_without_labels_pass_the_language_stage(spark):
    rows = [(1, "some text", None), (2, "?! 7", None), (3, None, None), (4, "漢字", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_toxic_words_are_found_with_signs_between_their_letters():
    rng = random.Random(3)
    clean = ["ka", "lo", "mi", "tu", "ra"]
    insults = ["zgrobnik", "zgrobnak", "pfuxwicht"]  # invented words stand for insults
    texts = [(_speak(rng, clean), 0) for _ in range(200)] + [(f"{_speak(rng, clean, 20)} {rng.choice(insults)} {_speak(rng, clean, 20)} {rng.choice(insults)}", 1) for _ in range(100)]
    model = toxicity.fit(texts)
    bad = toxicity.toxicity_scores(model, [f"{_speak(rng, clean)} {word} {_speak(rng, clean)}" for word in ("zgrobnik", "z.g.r.o.b.n.i.k", "z g r o b n i k", "PFUXWICHT!!")])
    good = toxicity.toxicity_scores(model, [_speak(rng, clean) for _ in range(50)])
    assert min(bad) > max(good)
    assert all(0 <= s <= 1 for s in toxicity.toxicity_scores(model, ODD_TEXTS))


def test_fingerprints_follow_shared_terms(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randint(0, 3000)}" for _ in range(200)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate([*texts, texts[0], None, ""])]
    lexicon = imatch.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string"))
    found = imatch.fingerprints(lexicon, [t for _, t in rows])
    assert found[0] == found[60] and found[61] == found[62] and len(set(found[:60])) == 60
    half = [" ".join(t.split()[:100] + u.split()[:100]) for t, u in itertools.pairwise(texts)]
    near = imatch.alike(found[:59], imatch.fingerprints(lexicon, half))
    far = imatch.alike(found[:59], found[1:60])
    assert near.mean() > 0.2 and far.mean() < 0.1
    assert len(imatch.fingerprints(lexicon, ODD_TEXTS)) == len(ODD_TEXTS)


@pytest.mark.parametrize("edits", [0, 1])
def test_copies_that_fill_much_of_a_corpus_stay_alike_when_edited(spark, edits):
    rng = random.Random(11)
    texts = [" ".join(f"w{rng.randint(0, 3000)}" for _ in range(200)) for _ in range(60)]
    notice = [f"notice{k}" for k in range(200)]
    copies = [" ".join([*notice, *(f"nr{i}x{k}" for k in range(edits))]) for i in range(30)]
    lexicon = imatch.learn_lexicon(spark.createDataFrame([(t,) for t in texts + copies], "text string"))
    own = imatch.fingerprints(lexicon, [copies[0]] * len(texts))
    half = [" ".join(rng.sample(notice, 100) + t.split()[:100]) for t in texts]
    few = [" ".join(notice + t.split()[:5]) for t in texts]
    near_half, near_few, far = (imatch.alike(own, imatch.fingerprints(lexicon, other)).mean() for other in (half, few, texts))
    assert near_few > 0.5 and near_half > 0.1 and far < 0.05, (near_half, near_few, far)


def test_document_frequencies_count_each_text_once(spark):
    repeated = imatch.document_frequencies(spark.createDataFrame([("a b",)] * 7 + [("b",), (None,), (None,)], "text string"))
    assert sorted(r["n_docs"] for r in repeated.collect()) == [1, 2]
    rows = [("a b a",), ("b c",), (None,), ("B",)]
    counts = imatch.document_frequencies(spark.createDataFrame(rows, "text string")).collect()
    assert sorted(r["n_docs"] for r in counts) == [1, 1, 3]


def test_main_text_of_an_unseen_page():
    model = main_text.learn_main_text()
    # An invented page.
    page = """<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
    <article><h1>Rain &amp; wind</h1><p>It rained   all
    day.<br>Then it <b>stopped</b>.<p>The end of it.</article><div class="comments"><p>I like rain.</p></div><form><p>Your name</p></form>
    <footer><p>&copy; Nobody</p></footer></body></html>"""
    assert main_text.main_text(model, page) == "Rain & wind\n\nIt rained all day. Then it stopped.\n\nThe end of it."
    for odd in (None, "", "<", "<p", "<!-- open", "</p></p>", "<script>never closed"):
        assert isinstance(main_text.main_text(model, odd), str)


@pytest.mark.parametrize("part", ["<svg/>", '<svg class="i" />', "<math/>", "<button>Share", "<select><option>One<option>Two", "<object data=x>", "<svg><path d=x />", "<button>A</button><button>B"])
def test_text_after_an_element_without_end_tag_is_kept(part):
    found = [b.text for b in main_text.read_blocks(f"<body><p>Before</p>{part}<p>After</p><div>Last <button>no</button>words</div></body>")]
    assert found == ["Before", "After", "Last words"]


def test_formulas_are_text_and_closed_controls_do_not_part_a_paragraph():
    page = "<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then <select><option>no</option></select><svg><g><svg></svg>no</g></svg>stop.</p>"
    assert [b.text for b in main_text.read_blocks(page)] == ["If x=2 then stop."]


def test_attributes_are_read_as_html_has_it():
    page = "<p title=it's>Hello world.</p><p>We don't go. <b>Never</b></p><p title='a > b' id=\"c'd\">Now.</p><p class=\"open>End of it."
    assert [b.text for b in main_text.read_blocks(page)] == ["Hello world.", "We don't go. Never", "Now.", "End of it."]


@pytest.mark.parametrize("piece", ['<p title="x>word ', "<b a='", '<a t=">" ', "<i <i ", "<div>", "<b></i>", "<svg><p>", "<! "])
def test_broken_pages_take_time_in_proportion(piece):
    began = time.monotonic()
    main_text.read_blocks(piece * 100_000)
    assert time.monotonic() - began < 20
