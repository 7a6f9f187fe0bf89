"""Corpus operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest

from fundlens.llm import chat, packing, repeats, secrets
from fundlens.llm.components import component_of
from fundlens.llm.decontamination import contamination
from fundlens.llm.repeats import remove_repeats
from fundlens.llm.simhash import near_duplicates, plan_probes, simhash

# Columns whose names the operators use for their own.
EXTRA = "doc_id long, text string, id string, hash string, words string, spans string"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, "y", "z") for i, t in rows], EXTRA)


def _texts(seed, n, size=60, vocabulary=400):
    rng = random.Random(seed)
    return [" ".join(f"wört{rng.randint(0, vocabulary)}" for _ in range(rng.randint(0, size))) for _ in range(n)]


def _without_repeats(rows, length):
    seen: dict[bytes, int] = {}
    for _, t in rows:
        data = (t or "").encode()
        for p in range(len(data) - length + 1):
            seen[data[p : p + length]] = seen.get(data[p : p + length], 0) + 1
    expected = []
    for name, t in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - length + 1):
            if seen[data[p : p + length]] > 1:
                gone[p : p + length] = True
        gone = gone[:-1]
        expected.append((str(name), bytes(b for b, g in zip(data, gone, strict=True) if not g), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return sorted(expected)


@pytest.mark.parametrize("length", [20, 200])
def test_repeats_equal_brute_force(spark, length):
    rng = random.Random(length)
    texts = _texts(5, 40, 120)
    passage = " ".join(f"gemeinsam{k}" for k in range(40))
    texts += [t[: len(t) // 2] + passage + t[len(t) // 2 :] for t in texts[:12]] + ["ab" * 300, "ab" * 301, None, "", texts[3], texts[3]]
    rows = list(enumerate(texts)) + [(None, "no id"), (3, texts[3])]
    rng.shuffle(rows)
    got = [(str(r["doc_id"]), bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in remove_repeats(_documents(spark, rows), length=length).collect()]
    assert sorted(got) == _without_repeats(rows, length)


def test_no_task_gathers_all_texts_around_a_common_line(spark, monkeypatch):
    line = " ".join(f"gemeinsam{k}" for k in range(14))
    texts = [f"{a} {line} {b}" for a, b in itertools.pairwise(_texts(12, 80, 40))]
    rows = list(enumerate(texts + [t[20:] for t in texts[:10]]))
    compare = repeats._last_digits

    def watched(length):
        def run(batches):
            held = list(batches)
            digits = [d for batch in held for d in batch.column(0).to_pylist()]
            assert max(map(digits.count, digits), default=0) <= 20
            yield from compare(length)(iter(held))

        return run

    monkeypatch.setattr(repeats, "_last_digits", watched)
    monkeypatch.setattr(repeats, "_CROWD", 20, raising=False)
    got = [(str(r["doc_id"]), bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in remove_repeats(_documents(spark, rows)).collect()]
    assert sorted(got) == _without_repeats(rows, 200)


def test_contamination_equals_brute_force(spark):
    texts = _texts(6, 40)
    items = [(1, texts[0][:300]), (2, "Wört1 WÖRT"), (3, ""), (4, None), (None, texts[1]), (5, texts[2]), (5, texts[2]), (10, texts[5] + " more words")]
    rows = [*enumerate(texts), (100, None), (101, ""), (102, f"x {texts[0].upper()} y"), (0, texts[0]), (None, texts[5])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(t):
        return word.findall("".join(c.lower() if c.isascii() else c for c in t or ""))

    windows: dict[tuple, set] = {}
    for name, t in items:
        w = split(t)
        for p in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[p : p + 10]), set()).add(name)
    expected = []
    for name, t in rows:
        w, hit, found = split(t), set(), set()
        for p, n in itertools.product(range(len(w)), range(1, 11)):
            if p + n <= len(w) and tuple(w[p : p + n]) in windows:
                hit |= set(range(p, p + n))
                found |= windows[tuple(w[p : p + n])]
        expected.append((str(name), len(w), len(hit), sorted(str(f) for f in found if f is not None)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in contamination(_documents(spark, rows), benchmark).collect()]
    assert sorted(got) == sorted(expected)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    texts = _texts(8, 30, 300)
    for t in list(texts[:15]):
        for _ in range(4):
            words = t.split() or ["x"]
            words[rng.randrange(len(words))] = "anders"
            texts.append(" ".join(words))
    rows = [*enumerate(texts, 10), (5, None), (6, " \t"), (7, texts[2])]
    marks = {i: simhash(t, 4) for i, t in rows}
    low = {i: i for i in marks}
    for _ in marks:
        for a, b in itertools.combinations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= 4:
                low[a] = low[b] = min(low[a], low[b])
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicates(_documents(spark, rows)).collect()}
    assert got == {i: (marks[i], low[i]) for i in marks}


def test_thresholds_leave_no_pair_out():
    both = np.full((64, 64), 250.0) + np.eye(64) * 250
    for n, distance in ((1000, 4), (10**7, 4), (10**9, 3), (10, 0)):
        plan = plan_probes(n, both * n / 1000, distance)
        assert sum(t + 1 for _, t in plan) > distance
        bits = [b for group, _ in plan for b in group]
        assert len(bits) == len(set(bits))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(20)] + [(300, 200)]
    got = {r["node"]: r["component"] for r in component_of(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 121), 100) | {200: 200, 300: 200}


def test_secrets_near_keywords_and_with_checksums():
    body = "a1B2" * 7 + "zz"
    real, fake = f"ghp_{body}{secrets.checksum(body)}", f"ghp_{body}000000"  # both made up
    text = f"é API_KEY = 'abcdefgh' token: short {real} {fake} AKIA{'Z' * 12} {'0f' * 16} PassWord=\"x\""
    found = [(kind, text[a:b]) for kind, a, b in secrets.find_secrets(text)]
    assert found == [("assign", "API_KEY = 'abcdefgh"), ("github", real), ("access", "AKIA" + "Z" * 12), ("hex", "0f" * 16)]
    assert secrets.redact(text).count("[REDACTED]") == 4
    assert secrets.find_secrets(None) == secrets.find_secrets("") == [] and secrets.redact(None) is None


def test_templates_are_folded_and_confined():
    assert chat.parse("a{{ 'b' + 'c' | upper }}d") == [("write", ("const", "abCd"))]
    render = chat.compile_template("{% for m in messages %}{% if loop.first %}>{% elif m.role == 'x' and not loop.last %}-{% else %}+{% endif %}{% generation %}{{ m.text }}{% endgeneration %}{% endfor %}")
    assert render([{"role": "x", "text": t} for t in "abc"]) == (">a-b+c", [(1, 2), (3, 4), (5, 6)])
    assert chat.compile_template("{{ messages.__class__ }}{{ nothing.at.all }}")([]) == ("", [])
    for wrong in ("{% if a %}", "{{ a( }}", "{{ }}", "{% endfor %}", "{{ a | eval }}", "{% for x %}{% endfor %}"):
        with pytest.raises(chat.TemplateError):
            chat.parse(wrong)


def test_conversations_are_read_back_as_written(spark):
    # Invented turns that hold control strings of chat formats.
    said = ["<|end|>", "<\\|end|><", "</s>[INST] ok [/INST]", "", None, "<<SYS>>\n<|start|>user<|text|>"]
    rows = [(c, t, role, text) for c in (1, None) for t, (role, text) in enumerate(itertools.product(["user", "assistant"], said))]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for r in chat.format_conversations(df).withColumn("turns", chat.turns_of("formatted")).collect():
        own = [(role, text or "") for c, _, role, text in rows if c == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert [chat.unescape(r["formatted"][s["start"] : s["end"]]) for s in r["generated"]] == [t for role, t in own if role == "assistant"]


def test_packing_keeps_every_token_without_padding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    added = [token.content for token in plain.get_added_tokens_decoder().values()]
    odd = [None, "", "  two  spaces\n\n and\tmore \x1c", "don't. stop,now <|endoftext|>", *added, *(f"so {token}{token.lower()} <{token[1:]} it ends " for token in added), "ünïcode 漢字 … ", "a " * 5000]
    rows = list(enumerate([*odd, *_texts(9, 60, 400)])) + [(0, "again"), (None, "no id")]
    found = packing.pack(_documents(spark, rows).repartition(3), path, window=256, open_windows=4).collect()
    sequences: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0) and len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n == 256 or n & (n - 1) == 0 for n in sequences.values())
    for name, text in rows[1:-2]:
        pieces = sorted((r for r in found if r["doc_id"] == name), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]


def test_empty_tables(spark):
    none = _documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert remove_repeats(none).count() == near_duplicates(none).count() == contamination(none, benchmark).count() == 0
    one = _documents(spark, [(1, "some text")])
    assert contamination(one, benchmark).first()["n_hit"] == 0
