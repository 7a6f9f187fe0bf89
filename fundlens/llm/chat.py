"""Chat formatting with a small sandboxed template language.

A template is parsed into a syntax tree, constants are folded, and the tree
becomes nested Python closures that write a conversation and mark what the
assistant generates. Templates can read the conversation and nothing else:
names and fields are looked up in plain dictionaries, and there are no calls.

Language::

    {{ expression }}                       writes a value
    {% for x in list %} ... {% endfor %}   with loop.index, loop.first, loop.last
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}   marks text to train on

Expressions have strings, integers, names, fields (``message.role``), ``==``,
``!=``, ``+`` (joins text), ``and``, ``or``, ``not``, parentheses and the
filters ``escape``, ``trim``, ``upper`` and ``lower``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each turn between markers; what the assistant says is trained on.
TURN_TEMPLATE = (
    "{% for message in messages %}<|start|>{{ message.role | escape }}<|text|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>{% endfor %}"
)

# Strings that control common chat formats: <|...|>, <s>, </s>, [INST], [/INST] and <<SYS>>.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")


def escape(text: str) -> str:
    """Puts a backslash into every control string, so that it controls nothing; :func:`unescape` takes it out again."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


_FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
_PART = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<text>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|().]))""")


class TemplateError(ValueError):
    """The template is not valid."""


class _Expression:
    """Parses one expression into nested tuples, folding what is constant: ("const", value), ("name", x), ..."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at, source = 0, source.strip()
        while at < len(source):
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((match.lastgroup, match[match.lastgroup]))
            at = match.end()
        self.at = 0

    def peek(self) -> tuple[str, str]:
        return self.tokens[self.at] if self.at < len(self.tokens) else ("end", "")

    def take(self, *wanted: str) -> str | None:
        kind, value = self.peek()
        if kind != "text" and value in wanted:
            self.at += 1
            return value
        return None

    def whole(self) -> tuple:
        tree = self.either()
        if self.peek()[0] != "end":
            raise TemplateError(f"unexpected {self.peek()[1]!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = _fold("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.take("and"):
            tree = _fold("and", tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return _fold("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.joined()
        while sign := self.take("==", "!="):
            tree = _fold(sign, tree, self.joined())
        return tree

    def joined(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = _fold("+", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.single()
        while self.take("|"):
            kind, name = self.peek()
            if kind != "name" or name not in _FILTERS:
                raise TemplateError(f"no filter {name!r}")
            self.at += 1
            tree = _fold(f"|{name}", tree)
        return tree

    def single(self) -> tuple:
        kind, value = self.peek()
        self.at += 1
        if kind == "text":
            return ("const", value[1:-1])
        if kind == "number":
            return ("const", int(value))
        if value == "(":
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return tree
        if kind != "name":
            raise TemplateError(f"unexpected {value!r}" if value else "an expression is missing")
        tree = ("name", value)
        while self.take("."):
            kind, value = self.peek()
            if kind != "name":
                raise TemplateError("a field name is missing")
            self.at += 1
            tree = ("field", tree, value)
        return tree


_OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: _written(a) + _written(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
} | {f"|{name}": (lambda a, f=f: f(_written(a))) for name, f in _FILTERS.items()}


def _written(value: object) -> str:
    return "" if value is None else str(value)


def _fold(operation: str, *parts: tuple) -> tuple:
    if all(part[0] == "const" for part in parts):
        return ("const", _OPERATIONS[operation](*(part[1] for part in parts)))
    return ("do", operation, *parts)


def _value(tree: tuple) -> Callable[[dict], object]:
    """The closure that works out an expression from the names in scope."""
    kind = tree[0]
    if kind == "const":
        return lambda scope, value=tree[1]: value
    if kind == "name":
        return lambda scope, name=tree[1]: scope.get(name)
    if kind == "field":
        of, name = _value(tree[1]), tree[2]

        def field(scope: dict) -> object:
            held = of(scope)
            return held.get(name) if isinstance(held, dict) else None

        return field
    operation, parts = _OPERATIONS[tree[1]], [_value(part) for part in tree[2:]]
    if len(parts) == 1:
        return lambda scope, one=parts[0]: operation(one(scope))
    return lambda scope, one=parts[0], other=parts[1]: operation(one(scope), other(scope))


def parse(template: str) -> list[tuple]:
    """The template's syntax tree: ("write", expression), ("for", name, expression, body), ("if", branches), ("generation", body)."""
    top: list[tuple] = []
    # Open blocks: what ends them, and where their content goes.
    stack: list[tuple[str, list[tuple], list]] = [("", top, [])]

    def put(node: tuple) -> None:
        body = stack[-1][1]
        if node[0] == "write" == (body[-1][0] if body else "") and node[1][0] == body[-1][1][0] == "const":
            body[-1] = ("write", ("const", _written(body[-1][1][1]) + _written(node[1][1])))
        elif node != ("write", ("const", "")):
            body.append(node)

    at = 0
    for match in _PART.finditer(template):
        put(("write", ("const", template[at : match.start()])))
        at = match.end()
        if match[1] is not None:
            put(("write", _Expression(match[1]).whole()))
            continue
        word, _, rest = match[2].strip().partition(" ")
        if word == "for":
            loop = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.*)", rest, re.DOTALL)
            if not loop:
                raise TemplateError(f"cannot read loop {rest!r}")
            body: list[tuple] = []
            put(("for", loop[1], _Expression(loop[2]).whole(), body))
            stack.append(("endfor", body, []))
        elif word == "if":
            branches = [(_Expression(rest).whole(), [])]
            put(("if", branches))
            stack.append(("endif", branches[0][1], branches))
        elif word in ("elif", "else") and stack[-1][0] == "endif":
            branches = stack.pop()[2]
            branches.append((_Expression(rest).whole() if word == "elif" else ("const", True), []))
            stack.append(("endif", branches[-1][1], branches))
        elif word == "generation":
            body = []
            put(("generation", body))
            stack.append(("endgeneration", body, []))
        elif word and word == stack[-1][0]:
            stack.pop()
        else:
            raise TemplateError(f"unexpected {{% {match[2].strip()} %}}")
    put(("write", ("const", template[at:])))
    if len(stack) > 1:
        raise TemplateError(f"{{% {stack[-1][0]} %}} is missing")
    return top


@dataclass
class _Output:
    parts: list[str]
    size: int
    spans: list[tuple[int, int]]


def _writer(nodes: list[tuple]) -> Callable[[dict, _Output], None]:
    """The closure that writes a list of nodes."""
    steps: list[Callable[[dict, _Output], None]] = []
    for node in nodes:
        if node[0] == "write":
            value = _value(node[1])

            def write(scope: dict, out: _Output, value: Callable = value) -> None:
                text = _written(value(scope))
                out.parts.append(text)
                out.size += len(text)

            steps.append(write)
        elif node[0] == "for":
            name, items, body = node[1], _value(node[2]), _writer(node[3])

            def repeat(scope: dict, out: _Output, name: str = name, items: Callable = items, body: Callable = body) -> None:
                held = items(scope)
                held = held if isinstance(held, list) else []
                for k, item in enumerate(held):
                    body(scope | {name: item, "loop": {"index": k + 1, "first": k == 0, "last": k == len(held) - 1}}, out)

            steps.append(repeat)
        elif node[0] == "if":
            # Branches that can never be taken are left out.
            ways = [(_value(test), _writer(body)) for test, body in node[1] if test[0] != "const" or test[1]]

            def choose(scope: dict, out: _Output, ways: list = ways) -> None:
                for test, body in ways:
                    if test(scope):
                        return body(scope, out)
                return None

            steps.append(choose)
        else:

            def generate(scope: dict, out: _Output, body: Callable = _writer(node[1])) -> None:
                start = out.size
                body(scope, out)
                out.spans.append((start, out.size))

            steps.append(generate)

    def run(scope: dict, out: _Output) -> None:
        for step in steps:
            step(scope, out)

    return run


@cache
def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to the formatted conversation and its spans to train on (code points, end exclusive)."""
    write = _writer(parse(template))

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output([], 0, [])
        write({"messages": messages}, out)
        return "".join(out.parts), out.spans

    return render


_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a conversation written with ``TURN_TEMPLATE``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(df: DataFrame, template: str = TURN_TEMPLATE, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and the ``generated`` spans within it.

    Turns are written in the order of ``turn``, a null turn first; equal turns
    by role, then text, so repeated rows are all written in a fixed order. A
    null role or text is empty. Rows with a null conversation id form one
    conversation. A conversation is one output row and must fit in memory;
    other than that tasks hold one batch at a time. Other columns are ignored.
    """
    compile_template(template)  # a template that is not valid fails here, not in a task
    rows = df.select(
        F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        messages: list[dict] = []
        current, kind = None, None

        def batch(done: list[tuple]) -> pa.RecordBatch:
            spans = [[{"start": s, "end": e} for s, e in x[2]] for x in done]
            return pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], kind), pa.array([x[1] for x in done], pa.string()), pa.array(spans, spans_type)], ["id", "formatted", "generated"])

        for rows in batches:
            kind, done = rows.column(0).type, []
            for name, said_by, said in zip(*(rows.column(k).to_pylist() for k in (0, 2, 3)), strict=True):
                if messages and name != current:
                    done.append((current, *render(messages)))
                    messages = []
                current = name
                messages.append({"role": said_by, "text": said})
            if done:
                yield batch(done)
        if messages:
            yield batch([(current, *render(messages))])

    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    found = ordered.mapInArrow(run, f"id {id_type}, formatted string, generated array<struct<start: long, end: long>>")
    return found.withColumnRenamed("id", conversation)


def turns_of(formatted: Column | str) -> Column:
    """The turns read back from text written with ``TURN_TEMPLATE``, as an array of structs (``role``, ``text``)."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            yield pa.array([[{"role": r, "text": t} for r, t in read_turns(x.as_py() or "")] for x in batch], kind)

    return F.arrow_udf(compute, "array<struct<role: string, text: string>>").asNondeterministic()(F.col(formatted) if isinstance(formatted, str) else formatted)


def unescaped(text: Column) -> Column:
    """Takes out what the ``escape`` filter has put in."""
    return F.regexp_replace(text, _ESCAPED.pattern, "$1$2")
