"""Packs tokenised texts into fixed-length training sequences, online and in bounded space.

Each task keeps a fixed number of sequences open. What is left of a text after
its full sequences goes where it fits best. If it fits nowhere, the fullest
open sequence is topped up with the beginning of it and sent off, so nothing
is padded. At the end of a partition the open sequences are merged; the last
tokens form sequences whose lengths are powers of two, which need no padding
either. No shuffle is needed and memory does not grow with the input.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm.words import released

_SPACE = r"\t-\r \x85\xa0  -     　"
#: A space that no other character follows; elsewhere a space begins a new token.
_LOOSE_SPACE = re.compile(rf" (?:[{_SPACE}]|$)")
#: Visible characters with the space before them, or white space: no token reaches beyond these bounds.
_CHUNK = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: How byte-level BPE cuts a text before it merges bytes.
_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED = 200_000
_FLUSH_BYTES = 8_000_000


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Tokens of a byte-level vocabulary as bytes.

    Such a vocabulary writes each byte as one character: printable Latin-1
    bytes as themselves, the others, in order, as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items() if all(c in byte_of for c in token)}


class CachedTokenizer(dict):
    """Token ids of texts as little-endian 32-bit integers.

    Holds the ids of words met before, each with a space in front of it.

    Reads the file of a byte-level BPE tokenizer whose ids follow the order of
    its merges. A text that spells an added token, such as an end mark, is left
    to the file's own tokenizer, which gives that token's id.
    """

    def __init__(self, path: str):
        super().__init__()
        self.known_signs: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.added = added = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = byte_ranks({t: i for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items() if t not in added})
        self.encoding = tiktoken.Encoding("bytes", pat_str=_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _fresh(self, text: str) -> bytes:
        return _as_bytes(self.encoding.encode_ordinary(text))

    def __missing__(self, word: str) -> bytes:
        # Tokens end before a line break and where signs follow a Latin letter or digit.
        line, _, rest = word.partition("\n")
        if rest and line:
            return self[line] + self._fresh(word[len(line) :])
        stem = word.rstrip(_SIGNS)
        if stem and stem != word and stem[-1] < "\u0250" and stem[-1].isalnum():
            return self[stem] + self._fresh(word[len(stem) :]) if len(word) - len(stem) > 3 else self[stem] + self.signs(word[len(stem) :])
        ids = self._fresh(" " + word)
        if len(self) < _CACHED and len(word) < 64:
            self[word] = ids
        return ids

    def signs(self, text: str) -> bytes:
        """Ids of a few signs, which are soon all known."""
        found = self.known_signs.get(text)
        if found is None:
            found = self.known_signs[text] = self._fresh(text)
        return found

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if _LOOSE_SPACE.search(text):
            return b"".join(self[x[1:]] if x[0] == " " and len(x) > 1 and not x.isspace() else self._fresh(x) for x in _CHUNK.findall(text))
        first, *words = text.split(" ")
        return self._fresh(first) + b"".join(map(self.__getitem__, words))


@cache
def tokenizer_at(path: str) -> CachedTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return CachedTokenizer(path)


@dataclass
class Packer:
    """Places texts into sequences; ``rows`` collects the pieces of finished ones.

    A piece is (document number, first token, its tokens' bytes).
    """

    window: int
    open_windows: int
    first_id: int = 0
    rows: list[tuple[int, int, bytes, int, int]] = field(default_factory=list)
    open: list[list] = field(default_factory=list)

    def _finish(self, pieces: list[tuple[int, int, bytes]]) -> None:
        at = 0
        for document, start, ids in pieces:
            self.rows.append((document, start, ids, self.first_id, at))
            at += len(ids) // 4
        self.first_id += 1

    def add(self, document: int, ids: bytes) -> None:
        start, size = 0, len(ids) // 4
        while size - start >= self.window:
            self._finish([(document, start, ids[4 * start : 4 * (start + self.window)])])
            start += self.window
        while start < size:
            rest = size - start
            # An open sequence is [free places, pieces].
            best = min((w for w in self.open if w[0] >= rest), key=lambda w: w[0], default=None)
            if best is None and len(self.open) < self.open_windows:
                self.open.append(best := [self.window, []])
            if best is None:
                best = min(self.open, key=lambda w: w[0])
                rest = best[0]
            best[1].append((document, start, ids[4 * start : 4 * (start + rest)]))
            best[0] -= rest
            start += rest
            if not best[0]:
                self.open.remove(best)
                self._finish(best[1])

    def close(self) -> None:
        """Merges what is still open."""
        left = [piece for window in sorted(self.open, key=lambda w: w[0]) for piece in window[1]]
        self.open = []
        total = sum(len(ids) for _, _, ids in left) // 4
        while total:
            room = min(self.window, 1 << (total.bit_length() - 1)) if total < self.window else self.window
            total -= room
            pieces = []
            while room:
                document, start, ids = left.pop(0)
                taken = min(room, len(ids) // 4)
                pieces.append((document, start, ids[: 4 * taken]))
                if 4 * taken < len(ids):
                    left.insert(0, (document, start + taken, ids[4 * taken :]))
                room -= taken
            self._finish(pieces)


def pack(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = 2048, end_id: int = 1, open_windows: int = 64) -> DataFrame:
    """Cuts and packs all texts into sequences of ``window`` tokens.

    Returns one row for each piece of a text: the id column, ``start`` (the
    text's tokens before the piece), ``length``, ``ids`` (the piece's token ids
    as little-endian unsigned 32-bit integers), ``doc_tokens`` (all tokens of
    the text), ``sequence_id`` and ``offset`` (the piece's place in its
    sequence). Each text ends with ``end_id``; a null text counts as empty. Of
    all sequences only the last few of a partition are shorter than
    ``window``, and their lengths are powers of two. Every row is packed, also
    repeated ones and those with a null id. ``tokenizer_file`` must be readable
    at the same path on every machine.
    """
    source = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_at(tokenizer_file)
        packer = Packer(window, open_windows, TaskContext.get().partitionId() << 33)
        ids_of: list = []
        sizes: list[int] = []
        id_kind = None

        def batch() -> pa.RecordBatch:
            document, start, ids, sequence, offset = zip(*packer.rows, strict=True)
            packer.rows = []
            columns = [
                pa.array([ids_of[d] for d in document], id_kind),
                pa.array(start, pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array([sizes[d] for d in document], pa.int64()),
                pa.array(sequence, pa.int64()),
                pa.array(offset, pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        end = _as_bytes([end_id])
        for rows in released(batches):
            id_kind = rows.column(0).type
            held = 0
            for name, text in zip(rows.column(0), rows.column(1), strict=True):
                ids = tokenizer.encode(text.as_py() or "") + end
                ids_of.append(name.as_py())
                sizes.append(len(ids) // 4)
                packer.add(len(ids_of) - 1, ids)
                held += len(ids)
                if held > _FLUSH_BYTES and packer.rows:
                    yield batch()
                    held = 0
        packer.close()
        if packer.rows:
            yield batch()

    schema = f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)
