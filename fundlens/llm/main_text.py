"""Main text of web pages by a linear-chain conditional random field over the page's text blocks.

A page is cut into leaf blocks: the text between two borders of block
elements. Each block is labelled as article or not. What speaks for a label
are the elements that the block lies in, words in their class and id names,
and traits of the text; learned transitions keep neighbours together. The
most probable labelling of the whole page (Viterbi) decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.llm.chain import best_labels, posteriors
from fundlens.llm.labelled_pages import LABELLED_PAGES

# As HTML has it, a quotation starts only right after "=". One that never ends is read up to the next white space.
# No part gives back what it has matched, so reading takes time in proportion to the page.
_ATTRIBUTE_PATTERN = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+"""
_ATTRIBUTE = re.compile(_ATTRIBUTE_PATTERN)
_TAG_REST = r"((?:[\s/]++|" + re.sub(r"\((?=[^?])", "(?:", _ATTRIBUTE_PATTERN) + r")*+)(?:>|\Z)"
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)" + _TAG_REST + r"|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WHITE = re.compile(r"\s+")

#: Their content is never text of the page. Markup in the first ones is text too, so only their own end tag ends them.
_RAW = {"script", "style", "title", "textarea", "iframe"}
_SILENT = {"noscript", "template", "svg", "select", "button", "object"}
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the next one of these ends, if it is still open.
_ENDED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Without an end tag, a silent element must not take the rest of the page with it.
_ENDED_BY |= {tag: _BLOCKS - {"option"} for tag in _SILENT}


@dataclass
class Block:
    """Text between two borders of block elements, with the names that surround it and the element it stands in."""

    text: str
    around: frozenset[str]
    own: str
    linked: int
    main: bool


@dataclass(frozen=True)
class _Element:
    """An open element, with what holds for all text in it."""

    tag: str = ""
    around: frozenset[str] = frozenset()
    own: str = ""
    main: bool = False
    silent: bool = False
    linked: bool = False


@dataclass
class _Page:
    """Reads a page's markup piece by piece and collects its blocks.

    Only elements that tell something about their text are kept open: blocks,
    links and silent ones.
    """

    blocks: list[Block] = field(default_factory=list)
    open: list[_Element] = field(default_factory=lambda: [_Element()])
    n_open: Counter[str] = field(default_factory=Counter)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self, text: str) -> None:
        if self.open[-1].silent:
            return
        self.parts.append(text)
        if self.open[-1].linked:
            self.linked += len(text)

    def border(self) -> None:
        text = _WHITE.sub(" ", unescape("".join(self.parts))).strip()
        if text:
            inside = self.open[-1]
            self.blocks.append(Block(text, inside.around, inside.own, self.linked, inside.main))
        self.parts, self.linked = [], 0

    def close(self, at: int) -> None:
        self.n_open.subtract(element.tag for element in self.open[at:])
        del self.open[at:]

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self.border()
            for at in range(len(self.open) - 1, 0, -1):
                if tag in _ENDED_BY.get(self.open[at].tag, ()):
                    self.close(at)
                    break
                if self.open[at].tag in _BLOCKS and self.open[at].tag != "option":
                    break
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.end("a")  # links do not lie in each other
        if tag in _VOID:
            return
        inside = self.open[-1]
        if tag in _BLOCKS:
            added, main = {tag}, inside.main
            for name, *values in _ATTRIBUTE.findall(attributes):
                if name.lower() in ("class", "id", "role"):
                    added |= {f".{part.lower()}" for part in _NAME_PART.findall("".join(values))}
                main = main or name == "main"
            around = inside.around if added <= inside.around else inside.around | added
            inside = replace(inside, tag=tag, around=around, own=tag, main=main)
        elif tag == "a" or tag in _SILENT:
            inside = replace(inside, tag=tag, silent=inside.silent or tag != "a", linked=inside.linked or tag == "a")
        else:
            return
        self.open.append(inside)
        self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.border()
        if not self.n_open[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self.close(at)
                return
            if tag not in _BLOCKS and self.open[at].tag in _BLOCKS:
                return


def _ends(html: str, last: int) -> dict[int, int]:
    """Where each silent element that has an end tag is over, by the place where its start tag ends."""
    begun: dict[str, list[int]] = {tag: [] for tag in _SILENT}
    found = {}
    for match in _MARKUP.finditer(html, 0, last):
        tag = (match[2] or "").lower()
        if tag in _SILENT:
            if match[1]:
                if begun[tag]:
                    found[begun[tag].pop()] = match.end()
            elif tag != "svg" or not match[3].endswith("/"):
                begun[tag].append(match.end())
    return found


def read_blocks(html: str) -> list[Block]:
    """The page's leaf blocks in page order; scripts, styles, comments and the like are left out."""
    page, at = _Page(), 0
    last = html.rfind(">") + 1  # what follows is text, even if it looks like the start of a tag
    ends: dict[int, int] | None = None
    while match := _MARKUP.search(html, at, last):
        if match.start() > at:
            page.text(html[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            page.end(tag)
        elif tag in ("svg", "math") and match[3].endswith("/"):
            continue
        elif tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
        elif tag in _SILENT:
            ends = _ends(html, last) if ends is None else ends
            if at in ends:
                at = ends[at]
            else:
                page.start(tag, match[3])
        else:
            page.start(tag, match[3])
    page.text(html[at:])
    page.border()
    return page.blocks


def _traits(block: Block) -> list[str]:
    """Traits of a block's text and of the element that it stands in."""
    length = len(block.text)
    return [
        f"own {block.own}",
        f"length {'short' if length < 25 else 'middling' if length < 100 else 'long'}",
        f"linked {min(4, 4 * block.linked // max(1, length))}",
        f"ends {block.text[-1] in '.!?:»”"'}",
        f"rights {'©' in block.text}",
        "any",
    ]


@dataclass(frozen=True)
class MainTextModel:
    """Learned weights in favour of the article, by trait, and of moves between the two labels."""

    weights: dict[str, float]
    moves: np.ndarray

    def choose(self, blocks: list[Block]) -> list[int]:
        """1 for each block of the article, 0 for the others."""
        known: dict[frozenset[str], float] = {}
        support = np.zeros((len(blocks), 2))
        for k, block in enumerate(blocks):
            if block.around not in known:
                known[block.around] = sum(self.weights.get(f"in {name}", 0.0) for name in block.around)
            support[k, 1] = known[block.around] + sum(self.weights.get(trait, 0.0) for trait in _traits(block))
        return best_labels(support, self.moves)


def learn_main_text(pages: list[str] | None = None, rounds: int = 1500) -> MainTextModel:
    """Fits the field on labelled pages by maximum likelihood, by default those of ``labelled_pages``."""
    read = [read_blocks(page) for page in (LABELLED_PAGES if pages is None else pages)]
    blocks = [block for page in read for block in page]
    traits = [[f"in {name}" for name in block.around] + _traits(block) for block in blocks]
    number = {trait: k for k, trait in enumerate(sorted({t for own in traits for t in own}))}
    has = np.zeros((len(blocks), len(number)))
    for k, own in enumerate(traits):
        has[k, [number[t] for t in own]] = 1
    lengths = np.array([len(page) for page in read])
    truth = np.array([int(block.main) for block in blocks])
    follows = np.setdiff1d(np.arange(len(truth) - 1), np.cumsum(lengths) - 1)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[follows], truth[follows + 1]), 1)
    weights, moves = np.zeros(len(number)), np.zeros((2, 2))
    # Where a block stands tells more surely what it is than how it reads.
    doubt = np.array([0.02 if trait.startswith("in ") else 1.0 for trait in number])
    for _ in range(rounds):
        found, expected = posteriors(np.column_stack([np.zeros(len(blocks)), has @ weights]), lengths, moves)
        weights += 0.05 * (has.T @ (truth - found[:, 1]) - doubt * weights)
        moves += 0.02 * (seen - expected - 2.0 * moves)
    return MainTextModel({trait: float(weights[k]) for trait, k in number.items()}, moves)


def main_text(model: MainTextModel, html: str | None) -> str:
    """The blocks of the article in page order, with an empty line between them."""
    blocks = read_blocks(html or "")
    return "\n\n".join(block.text for block, chosen in zip(blocks, model.choose(blocks), strict=True) if chosen)


def main_text_of(model: MainTextModel, html: Column | str) -> Column:
    """A column with the main text of each whole page; a null or empty page has an empty one."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(model, page.as_py()) for page in batch], pa.string())

    return F.arrow_udf(compute, "string").asNondeterministic()(F.col(html) if isinstance(html, str) else html)
