"""Toxicity scores from a support vector machine on a subsequence string kernel.

Two words are alike if they share subsequences of three letters, the more so
the closer together those stand. An insult with letters inserted or left out
therefore stays close to the plain one. The kernel is approximated through
landmark words (Nyström), on which a linear support vector machine is
trained. Its decision function is a weighted sum over the landmarks'
subsequences, so it folds into one table of letter triples and a word is
scored without comparing it with each landmark.

A text is scored by its most toxic words through a logistic curve fitted on
texts that the machine was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.sampling import sample_per_label
from fundlens.llm.words import Words, slices

_DECAY, _SPAN, _LONGEST = 0.6, 7, 64
_TOP = 3
#: Log-likelihood ratio from which a word counts as toxic in the first guess.
_EVIDENCE = 6.0
#: Share of its occurrences that such a word has in toxic texts at least.
_SHARE = 0.85
_DROPPED = 255
_FOLDS = 3


@cache
def _classes() -> np.ndarray:
    """A class from 1 to 62 for each letter, 0 for white space, ``_DROPPED`` for signs put between letters."""
    table = np.full(0x110000, _DROPPED, dtype=np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isspace():
            table[code] = 0
        elif char.isalpha():
            lower = char.lower()[0]
            table[code] = ord(lower) - 96 if "a" <= lower <= "z" else 27 + ord(lower) % 36
    return table


def toxic_words(texts: list[str]) -> Words:
    """Letters between white space, without the signs among them; single letters in a row form one word."""
    joined = " " + " ".join(texts) + " "
    classes = _classes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    kept = classes != _DROPPED
    # A gap between two single letters of the same text is no gap.
    places = np.flatnonzero(kept)
    codes = classes[places]
    gap = codes == 0
    at = np.arange(2, len(codes) - 2)
    if len(at):
        spelled = at[gap[at] & ~gap[at - 1] & ~gap[at + 1] & gap[at - 2] & gap[at + 2]]
        spelled = spelled[~np.isin(places[spelled], begins[1:] - 1)]
        places = np.delete(places, spelled)
        codes = np.delete(codes, spelled)
    inside = codes != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    return Words(len(texts), codes.astype(np.uint32), start, end, np.searchsorted(begins, places[start], side="right") - 1)


def _triples(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to lay out three letters within the span: last places, triple numbers and weight.

    The gap before a word and the one after it count as letters, which ties
    subsequences to the word's beginning or end.
    """
    codes = np.where(words.codes == 0, np.uint32(63), words.codes)
    place = np.arange(len(codes), dtype=np.int32)
    gaps = np.where(words.codes == 0, place, np.int32(0))
    since = place - np.concatenate([[0], np.maximum.accumulate(gaps)[:-1]]).astype(np.int32)
    for span in range(2, _SPAN + 1):
        last = np.flatnonzero(since >= span)
        ends = (codes[last - span] << 12) | codes[last]
        for inner in range(1, span):
            yield last, ends | (codes[last - inner] << 6), _DECAY ** (span + 1)


def _norm(lengths: np.ndarray) -> np.ndarray:
    """The kernel of a word of different letters with itself, by the word's length."""
    own = np.array([sum(max(0, n + 2 - span) * (span - 1) * _DECAY ** (2 * span + 2) for span in range(2, _SPAN + 1)) for n in range(_LONGEST + 1)])
    return np.sqrt(np.maximum(own, 1e-6))[np.minimum(lengths, _LONGEST)]


@dataclass(frozen=True)
class ToxicityModel:
    """``table``: what each letter triple adds to a word's decision value; ``curve``: the logistic curve of a text."""

    table: np.ndarray
    bias: float
    curve: np.ndarray

    def decide(self, words: Words) -> np.ndarray:
        """The decision value of each word; repeated words are worked out once."""
        _, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        distinct = words.pick(first)
        total = np.zeros(len(distinct.codes), np.float32)
        for last, ids, weight in _triples(distinct):
            total[last] += self.table[ids] * np.float32(weight)
        return (distinct.sums(total) / _norm(distinct.end - distinct.start) + self.bias)[which]


def _strongest(values: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """The ``_TOP`` largest decision values of each text, -2 where it has fewer words."""
    order = np.lexsort((-values, text))
    text, values = text[order], np.clip(values[order], -2, 2)
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    found = np.full((n_texts, _TOP), -2.0)
    found[text[rank < _TOP], rank[rank < _TOP]] = values[rank < _TOP]
    return found


def _train_machine(words: Words, first: np.ndarray, truth: np.ndarray, weight_of: np.ndarray, landmarks: int, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Trains the machine on distinct words; returns its table of triples and its bias."""
    distinct = words.pick(first)
    owner_at = np.repeat(np.arange(len(first)), np.diff(distinct.start, append=len(distinct.codes)))
    owner_at = np.concatenate([np.zeros(distinct.start[0], np.int64), owner_at])
    parts = [(owner_at[last], ids, np.full(len(ids), weight)) for last, ids, weight in _triples(distinct)]
    owner, ids, weight = (np.concatenate([p[k] for p in parts]) for k in range(3))
    weight = weight / _norm(distinct.end - distinct.start)[owner]

    chosen = np.concatenate([rng.permutation(np.flatnonzero(truth == side))[: landmarks // 2] for side in (1, -1)])
    order = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[order], np.arange(len(first) + 1))
    near = np.zeros((len(first), len(chosen)))
    tables = []
    for k, c in enumerate(chosen):
        own = order[bounds[c] : bounds[c + 1]]
        table = np.zeros(1 << 18)
        np.add.at(table, ids[own], weight[own])
        near[:, k] = np.bincount(owner, weight * table[ids], len(first))
        tables.append((ids[own], weight[own]))
    values, vectors = np.linalg.eigh(near[chosen] + 1e-3 * np.eye(len(chosen)))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    features = near @ root

    share = weight_of * np.where(truth > 0, 0.5 / max(1e-9, weight_of[truth > 0].sum()), 0.5 / max(1e-9, weight_of[truth < 0].sum()))
    line, bias, speed = np.zeros(len(chosen)), 0.0, np.zeros(len(chosen) + 1)
    for _ in range(800):
        short = np.maximum(0, 1 - truth * (features @ line + bias)) * truth * share
        push = np.append(features.T @ short - 3e-5 * line, short.sum())
        speed = 0.9 * speed + push
        line, bias = line + 0.5 * speed[:-1], bias + 0.5 * speed[-1]
    table = np.zeros(1 << 18)
    for (own_ids, own_weight), amount in zip(tables, root @ line, strict=True):
        np.add.at(table, own_ids, amount * own_weight)
    return table.astype(np.float32), float(bias)


def fit(samples: list[tuple[str, int]], landmarks: int = 320, seed: int = 3) -> ToxicityModel:
    """Learns from (text, 0 or 1) pairs.

    Which words make a toxic text toxic is not marked. The first guess takes
    words that occur in toxic texts far more often than in clean ones; the
    trained machine then picks the toxic words itself and is trained again.
    """
    blank = ToxicityModel(np.zeros(1 << 18, np.float32), 0.0, np.array([0.0] * _TOP + [-3.0]))
    if len({label for _, label in samples}) < 2:
        return blank
    rng = np.random.default_rng(seed)
    samples = sorted(set(samples))
    samples = [samples[i] for i in rng.permutation(len(samples))]
    label = np.array([int(x) for _, x in samples])
    words = toxic_words([text for text, _ in samples])
    if not len(words.start):
        return blank
    # Each text is judged by a machine that has not seen it; all of them together fit the curve.
    fold = np.arange(len(samples)) % _FOLDS
    seen = np.full((len(samples), _TOP), -2.0)
    for own in range(_FOLDS):
        machine = _learn_words(words, label, fold != own, landmarks, rng)
        if machine is not None:
            seen[fold == own] = _strongest(machine.decide(words), words.text, len(samples))[fold == own]
    machine = _learn_words(words, label, fold >= 0, landmarks, rng)
    return blank if machine is None else ToxicityModel(machine.table, machine.bias, _fit_curve(seen, label))


def _fit_curve(seen: np.ndarray, label: np.ndarray) -> np.ndarray:
    """A logistic curve by Newton's method in which no toxic word makes a text less toxic.

    The rarer label counts for more, by the root of how much rarer it is, so
    that a few toxic texts among many clean ones are enough for high scores.
    """
    share = np.where(label == 1, np.sqrt((label == 0).sum() / max(1, (label == 1).sum())), 1.0)
    used = np.arange(_TOP)
    while True:
        given = np.column_stack([seen[:, used], np.ones(len(seen))])
        held_back = np.diag([0.1] * len(used) + [1e-6])
        curve = np.zeros(len(used) + 1)
        for _ in range(25):
            likely = 1 / (1 + np.exp(-np.clip(given @ curve, -30, 30)))
            slope = given.T @ (share * (label - likely)) - held_back @ curve
            curve += np.linalg.solve(given.T @ (given * (share * likely * (1 - likely))[:, None]) + held_back, slope)
        if (curve[:-1] >= 0).all():
            break
        used = used[curve[:-1] >= 0]
    whole = np.zeros(_TOP + 1)
    whole[used], whole[-1] = curve[:-1], curve[-1]
    return whole


def _learn_words(words: Words, label: np.ndarray, trained: np.ndarray, landmarks: int, rng: np.random.Generator) -> ToxicityModel | None:
    """Finds toxic words from the texts marked in ``trained``; None if no word stands out."""
    _, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    # Occurrences after the same word count once, so copies of a text add nothing.
    after = np.concatenate([[0], which[:-1] + 1])
    in_toxic, in_clean = (
        np.bincount(np.unique(np.column_stack([which, after])[(trained & (label == side))[words.text]], axis=0)[:, 0], minlength=len(first))
        for side in (1, 0)
    )
    # How much better the toxic share among a word's occurrences explains them than the share among all does.
    usual = in_toxic.sum() / max(1, in_toxic.sum() + in_clean.sum())
    if usual in (0, 1):
        return None
    share = in_toxic / np.maximum(1, in_toxic + in_clean)
    evidence = in_toxic * np.log(np.maximum(share, 1e-9) / usual) + in_clean * np.log(np.maximum(1 - share, 1e-9) / (1 - usual))
    surest = guilty = (share >= _SHARE) & (evidence >= _EVIDENCE)
    if not guilty.any():
        return None
    clean = rng.permutation(np.flatnonzero(in_clean > 0))[:4000]
    often = np.argsort(-in_clean)[:500]
    for again in range(3):
        innocent = np.setdiff1d(np.union1d(clean, often), np.flatnonzero(guilty))
        used = np.concatenate([np.flatnonzero(guilty), innocent])
        truth = np.where(guilty[used], 1.0, -1.0)
        weight_of = np.where(guilty[used], 1.0, np.log2(2.0 + in_clean[used]))
        table, bias = _train_machine(words, first[used], truth, weight_of, landmarks, rng)
        machine = ToxicityModel(table, bias, np.zeros(_TOP + 1))
        if again < 2:
            value = machine.decide(words.pick(first))
            guilty = surest | ((value > 0.5) & (in_toxic >= 2) & (in_clean == 0))
            # Clean words that the machine takes for toxic ones teach it most.
            wrong = np.flatnonzero((in_clean > 0) & ~guilty)
            clean = np.union1d(clean, wrong[np.argsort(-value[wrong])[:1000]])
    return machine


def toxicity_scores(model: ToxicityModel, texts: list[str | None]) -> list[float]:
    """A score from 0 to 1 for each text; larger means that the label 1 is likelier."""
    found: list[float] = []
    for run in slices(texts):
        words = toxic_words(run)
        values = model.decide(words) if len(words.start) else np.zeros(0)
        line = _strongest(values, words.text, len(run)) @ model.curve[:-1] + model.curve[-1]
        found += (1 / (1 + np.exp(-line))).tolist()
    return found


def learn_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_label: int = 900) -> ToxicityModel:
    """Fits the model on the texts of at most ``per_label`` toxic and as many clean rows of ``labels``.

    Rows with a null id, text or label teach nothing. Without examples of both
    labels every text gets the same low score.
    """
    return fit(sample_per_label(documents, labels, id_col, text_col, label_col, per_label))


def toxicity_of(model: ToxicityModel, text: Column | str) -> Column:
    """A column with the toxicity score of each whole text; a null text counts as empty, an empty one scores low."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(toxicity_scores(model, batch.to_pylist()), pa.float64())

    return F.arrow_udf(compute, "double").asNondeterministic()(F.col(text) if isinstance(text, str) else text)
