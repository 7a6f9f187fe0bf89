"""Language identification by a linear-chain conditional random field over words.

Every word gets one label, a language. What speaks for a label are the word's
character n-grams (those at its edges are its affixes) and the word itself as
a lexicon entry; learned transition weights say how likely the language stays
or switches from word to word, so a code-switched text is labelled piece by
piece. Forward-backward gives each word's label probabilities, and a text's
language is the one with the largest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.chain import posteriors
from fundlens.llm.sampling import sample_per_label
from fundlens.llm.words import Words, mix, released, slices, split_words

#: Label of a text without any letter, and of all texts if no language is known.
UNDETERMINED = "und"
_GRAM_BITS, _LEXICON_BITS = 16, 18
_LENGTHS = (2, 3, 4)
_SPAN, _SEQUENCE = 12, 60


def _gram_ids(codes: np.ndarray) -> list[np.ndarray]:
    """For each n-gram length, the hashed n-gram ending at each character; 0 where there is none.

    An n-gram may begin or end with the gap beside a word, never hold it inside.
    """
    filled = codes != 0
    hashed = mix(codes.astype(np.uint64) + np.uint64(1))
    found = []
    key, inner = hashed, np.ones(len(codes), dtype=bool)
    for length in range(2, max(_LENGTHS) + 1):
        back = np.concatenate([np.zeros(length - 1, np.uint64), hashed[: -(length - 1)]])
        key = key * np.uint64(0x100000001B3) + back
        # All but the first and the last character must belong to the word.
        if length > 2:
            inner = inner & np.concatenate([np.zeros(length - 2, bool), filled[: -(length - 2)]])
        whole = inner & (filled | np.concatenate([np.zeros(1, bool), filled[:-1]]))
        ids = (mix(key) >> np.uint64(64 - _GRAM_BITS)).astype(np.int32)
        found.append(np.where(whole, np.maximum(ids, 1), 0))
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Learned weights: ``grams`` and ``lexicon`` by feature and language, ``moves`` between languages."""

    languages: tuple[str, ...]
    grams: np.ndarray
    lexicon: np.ndarray
    moves: np.ndarray

    def support(self, words: Words) -> np.ndarray:
        """What the features of each word say for each language; repeated words are worked out once."""
        hashes = words.hashes()
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        distinct = words.pick(first)
        total = np.zeros((len(distinct.codes), len(self.languages)), dtype=np.float32)
        for ids in _gram_ids(distinct.codes):
            total += self.grams[ids]
        return (distinct.sums(total) + self.lexicon[_entry(hashes[first])])[which]


def _entry(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _LEXICON_BITS)).astype(np.int32)


def fit(samples: list[tuple[str, str]], rounds: int = 30, words_per_text: int = 120, seed: int = 1) -> LanguageModel:
    """Learns the field's weights from (text, language) pairs by maximum likelihood.

    Spans of a few words from texts of different languages are strung
    together, which teaches the transitions what a switch looks like. Of each
    text up to ``words_per_text`` words are used, spread over the whole text.
    """
    languages = tuple(sorted({label for _, label in samples}))
    shape = (len(languages), len(languages))
    model = LanguageModel(languages, np.zeros((1 << _GRAM_BITS, shape[0]), np.float32), np.zeros((1 << _LEXICON_BITS, shape[0]), np.float32), np.zeros(shape, np.float32))
    if len(languages) < 2:
        return model
    words = split_words([text for text, _ in samples], letters_only=True)
    label = np.array([languages.index(x) for _, x in samples])[words.text]
    rng = np.random.default_rng(seed)
    spans = []
    for own in np.split(np.arange(len(words.text)), np.flatnonzero(np.diff(words.text)) + 1):
        cuts = [own[i : i + _SPAN] for i in range(0, len(own), _SPAN)]
        spans += [cuts[i] for i in rng.permutation(len(cuts))[: words_per_text // _SPAN]]
    chosen = np.concatenate([spans[i] for i in rng.permutation(len(spans))])
    lengths = np.diff(np.append(np.arange(0, len(chosen), _SEQUENCE), len(chosen)))
    label = label[chosen]

    # Feature ids of the chosen words only, each with the word it speaks for.
    counts = np.diff(words.start, append=len(words.codes))[chosen]
    chars = np.repeat(words.start[chosen] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    owner = np.repeat(np.arange(len(chosen)), counts)
    ids = [(x[chars][x[chars] > 0], owner[x[chars] > 0]) for x in _gram_ids(words.codes)]
    gram, gram_owner = np.concatenate([x for x, _ in ids]), np.concatenate([x for _, x in ids])
    entry = _entry(words.hashes()[chosen])

    truth = np.eye(shape[0], dtype=np.float32)[label]
    ends = np.cumsum(lengths) - 1
    follows = np.setdiff1d(np.arange(len(label) - 1), ends)
    seen_moves = np.zeros(shape)
    np.add.at(seen_moves, (label[follows], label[follows + 1]), 1)
    weights = [model.grams, model.lexicon, model.moves]
    squares = [np.full_like(w, 1e-8) for w in weights]
    for _ in range(rounds):
        support = model.lexicon[entry].astype(np.float64)
        for k in range(shape[0]):
            support[:, k] += np.bincount(gram_owner, model.grams[gram, k], len(label))
        found, expected = posteriors(support, lengths, model.moves)
        miss = truth - found
        steps = [
            np.stack([np.bincount(gram, miss[gram_owner, k], len(model.grams)) for k in range(shape[0])], axis=1),
            np.stack([np.bincount(entry, miss[:, k], len(model.lexicon)) for k in range(shape[0])], axis=1),
            seen_moves - expected,
        ]
        for weight, square, step, rate in zip(weights, squares, steps, (0.08, 0.04, 0.1), strict=True):
            step = step - 0.05 * weight
            square += step**2
            weight += (rate * step / np.sqrt(square)).astype(np.float32)
    return model


def classify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The language of each text and the mean probability of that label over its words."""
    names, scores = [], []
    for run in slices(texts):
        words = split_words(run, letters_only=True)
        lengths = np.bincount(words.text, minlength=len(run))
        if not model.languages or not len(words.start):
            names += [UNDETERMINED] * len(run)
            scores += [0.0] * len(run)
            continue
        has = lengths > 0
        found, _ = posteriors(model.support(words), lengths[has], model.moves)
        mean = np.zeros((len(run), found.shape[1]))
        mean[has] = np.add.reduceat(found, (np.cumsum(lengths) - lengths)[has], axis=0) / lengths[has, None]
        best = mean.argmax(axis=1)
        names += [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, has, strict=True)]
        scores += [min(1.0, float(x)) for x in mean.max(axis=1)]
    return names, scores


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 200) -> LanguageModel:
    """Fits the field on at most ``per_language`` rows of each language found in ``labelled``.

    Rows whose language, id or text is null teach nothing. Without any
    labelled row the model knows no language and calls every text
    undetermined.
    """
    return fit(sample_per_label(labelled, labelled, id_col, text_col, lang_col, per_language))


def language_of(model: LanguageModel, text: Column | str) -> Column:
    """A struct column (``lang``, ``score``, ``has_letters``) with the language of each text.

    A null text, an empty one and one without letters are ``und`` with score
    0. So is every text if the model knows no language; ``has_letters`` tells
    the two cases apart. Texts of any length are read whole. Equal texts get equal results.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in released(batches):
            texts = batch.to_pylist()
            names, scores = classify(model, texts)
            letters = [name != UNDETERMINED or any(map(str.isalpha, text or "")) for name, text in zip(names, texts, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(letters, pa.bool_())], ["lang", "score", "has_letters"])

    return F.arrow_udf(predict, "lang string, score double, has_letters boolean").asNondeterministic()(F.col(text) if isinstance(text, str) else text)
