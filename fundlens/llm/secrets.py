"""Secret scans: a keyword automaton finds where to look, patterns decide there, checksums confirm.

One pass of an Aho-Corasick automaton over a text finds all keywords at once.
Patterns are then tried at those places only, anchored, instead of at every
character. Tokens that carry a checksum are reported only if it is right, so
look-alikes are left alone. A long run of hexadecimal digits has no keyword;
it is found by a pattern of its own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.llm.words import released

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
#: Kinds that are defined by their pattern alone.
PATTERN_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_GITHUB = re.compile(r"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_NPM = re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, keywords in _KEYWORDS.items():
        for keyword in keywords:
            found.add_word(keyword, (kind, len(keyword)))
    found.make_automaton()
    return found


def _lowered(text: str) -> str:
    """Lower case of the same length, so that places stay those of the text."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def checksum(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


def _confirmed(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return checksum(match[1]) == match[2]


_PATTERNS = {"assign": _ASSIGN, "access": _ACCESS, "github": _GITHUB, "npm": _NPM}


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) in code points, end exclusive, by start and then in the order of ``KINDS``.

    Matches of one kind never overlap: after a match, also one that is then
    refused, the search for that kind goes on behind it.
    """
    if not text:
        return []
    hits = sorted((end + 1 - length, kind) for end, (kind, length) in _automaton().iter(_lowered(text)))
    free = dict.fromkeys(_PATTERNS, 0)
    found = [("hex", *match.span()) for match in _HEX.finditer(text)]
    for start, kind in hits:
        if start >= free[kind] and (match := _PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if _confirmed(kind, match):
                found.append((kind, *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str | None, mark: str = "[REDACTED]") -> str | None:
    """The text with every secret, overlapping ones together, replaced by ``mark``."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def secrets_of(text: Column | str) -> Column:
    """An array column of structs (``kind``, ``start``, ``end``) with all secrets of each whole text.

    A null or empty text has none.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            yield pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t.as_py())] for t in batch], kind)

    return F.arrow_udf(compute, "array<struct<kind: string, start: long, end: long>>").asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def redacted(text: Column | str, mark: str = "[REDACTED]") -> Column:
    """A column with each text's secrets replaced by ``mark``; a null text stays null."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in released(batches):
            yield pa.array([redact(t.as_py(), mark) for t in batch], pa.string())

    return F.arrow_udf(compute, "string").asNondeterministic()(F.col(text) if isinstance(text, str) else text)
