"""A compiler for chat templates.

The language is the part of Jinja that chat templates need: text, ``{{ value }}``,
``{% for x in list %}``, ``{% if %}``/``elif``/``else``, and ``{% generation %}``
around text that a model should learn to write. Values are literals, names,
fields (``m.role`` or ``m['role']``), ``loop.first``/``last``/``index0``,
``==``, ``!=``, ``in``, ``and``, ``or``, ``not``, ``~`` to join texts, and filters.
``{{-``, ``-}}``, ``{%-`` and ``-%}`` drop the white space next to them.

A template is parsed into a tree, constant parts are worked out once, and every
remaining node becomes a Python closure. The language has no calls, no access to
Python attributes and no loops but over given lists, so a template can do
nothing but write text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

#: A value or a tag. A minus sign inside its braces takes in the white space on that side.
_PART = re.compile(r"(?:\s*\{\{-|\{\{)(.*?)(?:-\}\}\s*|\}\})|(?:\s*\{%-|\{%)\s*(.*?)\s*(?:-%\}\s*|%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[~|.()\[\]]))""")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_WORDS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """A template that can't be compiled."""


@dataclass
class Constant:
    value: Any


@dataclass
class Name:
    name: str


@dataclass
class Apply:
    """A pure function of other values."""

    function: Callable
    of: list


@dataclass
class Loop:
    name: str
    over: Any
    body: list


@dataclass
class Choice:
    branches: list  # of (condition, body)


@dataclass
class Generation:
    body: list


@dataclass
class Output:
    """Written text, its length so far, and the spans to learn from."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def _get(value: Any, key: Any) -> Any:
    if isinstance(value, dict):
        return value.get(key)
    if isinstance(value, list) and isinstance(key, int):
        return value[key] if key < len(value) else None
    return None


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _contains(part: Any, whole: Any) -> bool:
    return whole is not None and part in whole


class _Parser:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.source, self.filters, self.tokens, at = source, filters, [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()

    def take(self, *texts: str) -> str | None:
        if self.tokens and self.tokens[0][0] > 2 and self.tokens[0][1] in texts:
            return self.tokens.pop(0)[1]
        return None

    def need(self, text: str) -> None:
        if not self.take(text):
            raise TemplateError(f"{text!r} is missing in {self.source!r}")

    def whole(self) -> Any:
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return value

    def either(self) -> Any:
        left = self.both()
        while self.take("or"):
            left = Apply(lambda a, b: a or b, [left, self.both()])
        return left

    def both(self) -> Any:
        left = self.negated()
        while self.take("and"):
            left = Apply(lambda a, b: a and b, [left, self.negated()])
        return left

    def negated(self) -> Any:
        return Apply(lambda a: not a, [self.negated()]) if self.take("not") else self.compared()

    def compared(self) -> Any:
        left = self.joined()
        sign = self.take("==", "!=", "in")
        if not sign:
            return left
        function = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": _contains}[sign]
        return Apply(function, [left, self.joined()])

    def joined(self) -> Any:
        left = self.filtered()
        while self.take("~"):
            left = Apply(lambda a, b: _text(a) + _text(b), [left, self.filtered()])
        return left

    def filtered(self) -> Any:
        value = self.fielded()
        while self.take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            value = Apply(self.filters[name], [value])
        return value

    def fielded(self) -> Any:
        value = self.single()
        while sign := self.take(".", "["):
            if sign == "[":
                value = Apply(_get, [value, self.either()])
                self.need("]")
            elif self.tokens and self.tokens[0][0] == 3:
                value = Apply(_get, [value, Constant(self.tokens.pop(0)[1])])
            else:
                raise TemplateError(f"a field name is missing in {self.source!r}")
        return value

    def single(self) -> Any:
        if self.take("("):
            value = self.either()
            self.need(")")
            return value
        if not self.tokens or self.tokens[0][0] == 4:
            raise TemplateError(f"a value is missing in {self.source!r}")
        kind, text = self.tokens.pop(0)
        if kind == 1:
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        if kind == 2:
            return Constant(int(text))
        return Constant(_WORDS[text]) if text in _WORDS else Name(text)


def parse(source: str, filters: dict[str, Callable]) -> list:
    """The template's tree: constants, values to write, loops, choices and generations."""
    top: list = []
    open_tags: list[tuple[str, Any]] = []
    body, at = top, 0

    def value(text: str) -> Any:
        return _Parser(text, filters).whole()

    for found in _PART.finditer(source):
        body.append(Constant(source[at:found.start()]))
        at = found.end()
        if found[1] is not None:
            body.append(value(found[1]))
            continue
        tag, _, rest = found[2].partition(" ")
        if tag == "for":
            name, _, over = rest.partition(" in ")
            node = Loop(name.strip(), value(over), [])
            body.append(node)
            open_tags.append(("for", body))
            body = node.body
        elif tag == "if":
            node = Choice([(value(rest), [])])
            body.append(node)
            open_tags.append(("if", body))
            body = node.branches[0][1]
        elif tag in ("elif", "else") and open_tags and open_tags[-1][0] == "if":
            node = open_tags[-1][1][-1]
            node.branches.append((value(rest) if tag == "elif" else Constant(True), []))
            body = node.branches[-1][1]
        elif tag == "generation":
            node = Generation([])
            body.append(node)
            open_tags.append(("generation", body))
            body = node.body
        elif open_tags and tag == f"end{open_tags[-1][0]}":
            body = open_tags.pop()[1]
        else:
            raise TemplateError(f"unexpected tag {found[2]!r}")
    if open_tags:
        raise TemplateError(f"{open_tags[-1][0]!r} isn't closed")
    body.append(Constant(source[at:]))
    return top


def fold(node: Any) -> Any:
    """Work out what doesn't depend on the conversation."""
    if isinstance(node, list):
        out: list = []
        for part in map(fold, node):
            if isinstance(part, list):
                out += part
            elif isinstance(part, Constant) and out and isinstance(out[-1], Constant):
                out[-1] = Constant(_text(out[-1].value) + _text(part.value))
            elif not isinstance(part, Constant) or _text(part.value):
                out.append(part)
        return out
    if isinstance(node, Apply):
        of = [fold(x) for x in node.of]
        constant = all(isinstance(x, Constant) for x in of)
        return Constant(node.function(*[x.value for x in of])) if constant else Apply(node.function, of)
    if isinstance(node, Loop):
        return Loop(node.name, fold(node.over), fold(node.body))
    if isinstance(node, Generation):
        return Generation(fold(node.body))
    if isinstance(node, Choice):
        branches = []
        for condition, body in node.branches:
            condition = fold(condition)
            if isinstance(condition, Constant) and not condition.value:
                continue
            branches.append((condition, fold(body)))
            if isinstance(condition, Constant):
                break
        if not branches or isinstance(branches[0][0], Constant):
            return branches[0][1] if branches else []
        return Choice(branches)
    return node


def _value(node: Any) -> Callable[[dict], Any]:
    """A closure that gives an expression's value for the names in scope."""
    if isinstance(node, Constant):
        return lambda names, value=node.value: value
    if isinstance(node, Name):
        return lambda names, name=node.name: names.get(name)
    function, of = node.function, [_value(x) for x in node.of]
    if len(of) == 1:
        return lambda names, one=of[0]: function(one(names))
    return lambda names, one=of[0], two=of[1]: function(one(names), two(names))


def _writer(node: Any) -> Callable[[dict, Output], None]:
    """A closure that writes a node's text."""
    if isinstance(node, list):
        writers = [_writer(x) for x in node]

        def write_all(names: dict, out: Output) -> None:
            for write in writers:
                write(names, out)
        return write_all
    if isinstance(node, Constant):
        return lambda names, out, text=_text(node.value): out.write(text)
    if isinstance(node, Loop):
        over, body = _value(node.over), _writer(node.body)

        def write_loop(names: dict, out: Output) -> None:
            rows = over(names) or []
            for k, row in enumerate(rows):
                loop = {"index0": k, "first": k == 0, "last": k == len(rows) - 1}
                body({**names, node.name: row, "loop": loop}, out)
        return write_loop
    if isinstance(node, Choice):
        branches = [(_value(condition), _writer(body)) for condition, body in node.branches]

        def write_choice(names: dict, out: Output) -> None:
            for condition, write in branches:
                if condition(names):
                    return write(names, out)
        return write_choice
    if isinstance(node, Generation):
        body = _writer(node.body)

        def write_generation(names: dict, out: Output) -> None:
            start = out.size
            body(names, out)
            out.spans.append((start, out.size))
        return write_generation
    value = _value(node)
    return lambda names, out: out.write(_text(value(names)))


def compile_template(source: str, filters: dict[str, Callable]) -> Callable[[dict], Output]:
    """A function that renders the template for given names."""
    write = _writer(fold(parse(source, filters)))

    def render(names: dict) -> Output:
        out = Output()
        write(names, out)
        return out

    return render
