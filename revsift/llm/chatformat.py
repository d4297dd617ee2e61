"""Conversations formatted for training by a small template language.

A template is parsed into a syntax tree, its constant parts are computed once,
and the rest becomes Python closures.  It has ``{{ value }}``, ``{% for %}``,
``{% if %}`` with ``{% else %}``, and ``{% generation %}`` around what a model is
to learn.  Values are names, their fields, strings, ``~`` to join, ``==``, ``!=``
and the filters below.  A template reaches nothing but the values it is given: it
has no calls, no imports and no attributes.

Each turn of a conversation becomes one row.  A task streams over its rows, so
even a conversation of millions of turns needs little memory.

NULL roles and texts are empty.  Turns of equal number stand in the order of
their role and text; those without a number come first.  Rows without a
``conv_id`` form one conversation.  Repeated rows are turns of their own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

# Control strings start with "<|".  Inside texts a backslash parts the two characters.
CHAT_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape }}<|im_sep|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>{% endfor %}")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str
    fields: tuple[str, ...] = ()


@dataclass(frozen=True)
class Apply:
    """An operator or filter on values."""

    function: Callable
    values: tuple


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class Loop:
    name: str
    source: object
    body: tuple


@dataclass(frozen=True)
class Choice:
    condition: object
    body: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_SYMBOL = re.compile(r"""\s*('[^']*'|"[^"]*"|\w+|==|!=|[~|.])""")


def _join(a: object, b: object) -> str:
    return f"{a}{b}"


OPERATORS: dict[str, Callable] = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "~": _join}


def parse_value(source: str) -> object:
    """A value of a template: operands from left to right, filters bind first."""
    symbols = _SYMBOL.findall(source)
    if "".join(symbols) != re.sub(r"""\s+(?=(?:[^'"]|'[^']*'|"[^"]*")*$)""", "", source):
        raise ValueError(f"not a value: {source.strip()!r}")
    symbols.append("")

    def operand() -> object:
        first = symbols.pop(0)
        if first[:1] in ("'", '"') and first:
            value: object = Constant(first[1:-1])
        elif first.isidentifier():
            value = Name(first)
        else:
            raise ValueError(f"not a value: {source.strip()!r}")
        while symbols[0] in (".", "|"):
            sign, word = symbols.pop(0), symbols.pop(0)
            if sign == "." and isinstance(value, Name) and word.isidentifier():
                value = replace(value, fields=(*value.fields, word))
            elif sign == "|" and word in FILTERS:
                value = Apply(FILTERS[word], (value,))
            else:
                raise ValueError(f"unknown field or filter {word!r}")
        return value

    value = operand()
    while sign := symbols.pop(0):
        if sign not in OPERATORS:
            raise ValueError(f"not a value: {source.strip()!r}")
        value = Apply(OPERATORS[sign], (value, operand()))
    return value


def parse(template: str) -> tuple:
    """The syntax tree of a template."""
    parts: list[tuple[str, str]] = []
    at = 0
    for tag in _TAG.finditer(template):
        parts += [("text", template[at:tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    parts += [("text", template[at:]), ("tag", "end")]

    def body(*ends: str) -> tuple[tuple, str]:
        nodes: list = []
        while True:
            if not parts:
                raise ValueError(f"missing {ends[-1]}")
            kind, source = parts.pop(0)
            words = source.split(None, 1)
            if kind == "text":
                nodes.append(Output(Constant(source)))
            elif kind == "value":
                nodes.append(Output(parse_value(source)))
            elif source in ends:
                return tuple(nodes), source
            elif loop := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", source, re.DOTALL):
                nodes.append(Loop(loop[1], parse_value(loop[2]), body("endfor")[0]))
            elif words[:1] == ["if"] and len(words) == 2:
                then, end = body("else", "endif")
                nodes.append(Choice(parse_value(words[1]), then, body("endif")[0] if end == "else" else ()))
            elif source == "generation":
                nodes.append(Generation(body("endgeneration")[0]))
            else:
                raise ValueError(f"unexpected {source!r}")

    return body("end")[0]


def fold(value: object) -> object:
    """A value with its constant parts computed."""
    if not isinstance(value, Apply):
        return value
    values = tuple(map(fold, value.values))
    if all(isinstance(v, Constant) for v in values):
        return Constant(value.function(*[v.value for v in values]))
    return Apply(value.function, values)


def fold_body(nodes: tuple) -> tuple:
    """A body with constants computed, decided branches taken and neighbouring texts joined."""
    folded: list = []
    for node in nodes:
        match node:
            case Output(value):
                new: tuple = (Output(fold(value)),)
            case Choice(condition, body, otherwise):
                condition = fold(condition)
                new = (Choice(condition, fold_body(body), fold_body(otherwise)),)
                if isinstance(condition, Constant):
                    new = fold_body(body if condition.value else otherwise)
            case Loop(name, source, body):
                new = (Loop(name, fold(source), fold_body(body)),)
            case Generation(body):
                new = (Generation(fold_body(body)),)
        for one in new:
            match (folded[-1:], one):
                case (_, Output(Constant(""))):
                    pass
                case ([Output(Constant(before))], Output(Constant(after))):
                    folded[-1] = Output(Constant(_join(before, after)))
                case _:
                    folded.append(one)
    return tuple(folded)


# What a template renders: pieces of text with whether they are for the model to learn, and None after each turn.
Piece = tuple[str, bool] | None
Names = dict[str, object]


def value_closure(value: object) -> Callable[[Names], object]:
    match value:
        case Constant(constant):
            return lambda names: constant
        case Name(name, fields):
            def look_up(names: Names) -> object:
                found = names[name]
                for field in fields:
                    found = found[field]
                return found

            return look_up
        case Apply(function, values):
            closures = list(map(value_closure, values))
            return lambda names: function(*[c(names) for c in closures])
    raise TypeError(value)


def body_closure(nodes: tuple) -> Callable[[Names], Iterator[Piece]]:
    closures = list(map(_node_closure, nodes))
    return lambda names: chain.from_iterable(c(names) for c in closures)


def _node_closure(node: object) -> Callable[[Names], Iterable[Piece]]:
    match node:
        case Output(value):
            shown = value_closure(value)
            return lambda names: [(str(shown(names)), False)]
        case Choice(condition, body, otherwise):
            decide, yes, no = value_closure(condition), body_closure(body), body_closure(otherwise)
            return lambda names: yes(names) if decide(names) else no(names)
        case Generation(body):
            inner = body_closure(body)
            return lambda names: (piece and (piece[0], True) for piece in inner(names))
        case Loop(name, source, body):
            items, inner = value_closure(source), body_closure(body)

            def repeat(names: Names) -> Iterator[Piece]:
                for item in items(names):
                    yield from inner(names | {name: item})
                    yield None

            return repeat
    raise TypeError(node)


def compile_template(template: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function that renders the ``messages`` of a conversation piece by piece."""
    render = body_closure(fold_body(parse(template)))
    return lambda messages: render({"messages": messages})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FORMATTED = pa.schema([("conv_id", pa.int64()), ("text", pa.string()), ("learned", _SPANS)])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """``(conv_id, text, learned)``: the formatted turns, with the spans of ``text`` that a model is to learn.

    The rows of a conversation come one after another in one partition, in the order of its turns.
    """
    compile_template(template)  # a faulty template fails here and not in a task

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        render = compile_template(template)
        for conv_id, rows in groupby(_rows(batches), lambda row: row["conv_id"]):
            messages = ({"role": r["role"] or "", "text": r["text"] or ""} for r in rows)
            texts, learned, at = [], [], 0
            for piece in chain(render(messages), [None]):
                if piece:
                    texts.append(piece[0])
                    if piece[1]:
                        learned.append({"start": at, "end": at + len(piece[0])})
                    at += len(piece[0])
                elif texts:
                    yield conv_id, "".join(texts), learned
                    texts, learned, at = [], [], 0

    ordered = (conversations.selectExpr("cast(conv_id AS bigint) conv_id", "turn", "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(lambda batches: _batches(turns(batches), _FORMATTED),
                              "conv_id bigint, text string, learned array<struct<start:bigint, end:bigint>>")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from conversations formatted by ``CHAT_TEMPLATE``, as counts and SHA-256 digests."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), lambda row: row["conv_id"]):
            turns, loss = sha256(), sha256()
            n_turns = loss_chars = formatted_chars = 0
            for row in rows:
                formatted_chars += len(row["text"])
                for role, text in _TURN.findall(row["text"]):
                    n_turns += 1
                    turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                for span in row["learned"]:
                    text = unescape(row["text"][span["start"]:span["end"]])
                    loss_chars += len(text)
                    loss.update(text.encode())
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    return formatted.mapInArrow(
        lambda batches: _batches(read(batches), _DIGESTS),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
