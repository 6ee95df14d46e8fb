"""A small, sandboxed template language for chat formats.

``{{ expression }}`` prints, ``{% for x in list %}``, ``{% if %}``, ``{% elif %}``,
``{% else %}`` and ``{% end... %}`` steer, and ``{% generation %}`` marks text
that a model is to learn. Expressions have names, ``a.b`` and ``a['b']`` on
mappings, string and number constants, ``+ == != and or not in``, brackets and
the filters ``|trim``, ``|upper``, ``|lower`` and ``|escape``. Nothing else is
reachable: there are no calls, and attributes are looked up in mappings only.

A template is parsed into a syntax tree, constant parts are folded, and the
tree becomes one Python closure that appends pieces of text to a list.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

TOKEN = re.compile(r"""\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)"""
                   r"""|(?P<name>[A-Za-z_]\w*)|(?P<mark>==|!=|[-+.|()\[\]]))""", re.S)
PIECE = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
WORDS = {"and", "or", "not", "in", "true", "false", "none"}


class TemplateError(ValueError):
    """The template isn't in the language, or a value isn't of a kind it can use."""


@dataclass(frozen=True)
class Node:
    """A part of the syntax tree: its kind, its own value and the parts below."""

    kind: str
    value: object = None
    parts: tuple = ()


@dataclass
class Output:
    """Pieces of text, and the character ranges marked as generated."""

    pieces: list[str] = field(default_factory=list)
    size: int = 0
    marks: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)


class _Expression:
    """Reads one expression by falling precedence: or, and, not, comparison, +, |."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:at + 20]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.at = 0

    def take(self, *texts: str) -> str | None:
        if self.at < len(self.tokens):
            kind, text = self.tokens[self.at]
            if kind != "string" and text in texts:
                self.at += 1
                return text
        return None

    def need(self, text: str) -> None:
        if not self.take(text):
            raise TemplateError(f"{text!r} is missing")

    def name(self) -> str:
        if self.at < len(self.tokens) and self.tokens[self.at][0] == "name" \
                and self.tokens[self.at][1] not in WORDS:
            self.at += 1
            return self.tokens[self.at - 1][1]
        raise TemplateError("a name is missing")

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", None, (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", None, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        while sign := self.take("==", "!=", "in"):
            node = Node(sign, None, (node, self.joined()))
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", None, (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.reached()
        while self.take("|"):
            node = Node("filter", self.name(), (node,))
        return node

    def reached(self) -> Node:
        node = self.atom()
        while sign := self.take(".", "["):
            if sign == ".":
                key = Node("constant", self.name())
            else:
                key = self.either()
                self.need("]")
            node = Node("get", None, (node, key))
        return node

    def atom(self) -> Node:
        if self.take("("):
            node = self.either()
            self.need(")")
            return node
        if word := self.take("true", "false", "none"):
            return Node("constant", {"true": True, "false": False, "none": None}[word])
        if self.at < len(self.tokens):
            kind, text = self.tokens[self.at]
            if kind == "string":
                self.at += 1
                return Node("constant", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]),
                                               text[1:-1], flags=re.S))
            if kind == "number":
                self.at += 1
                return Node("constant", int(text))
        return Node("name", self.name())


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    pieces, at = PIECE.split(source), 0

    def block(*ends: str) -> tuple[Node, str]:
        nonlocal at
        parts = []
        while at < len(pieces):
            piece = pieces[at]
            at += 1
            if piece.startswith("{{") and piece.endswith("}}"):
                parts.append(Node("print", None, (_Expression(piece[2:-2]).whole(),)))
            elif piece.startswith("{%") and piece.endswith("%}"):
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return Node("block", None, tuple(parts)), f"{word} {rest}".strip()
                parts.append(statement(word, rest))
            elif piece:
                parts.append(Node("text", piece))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return Node("block", None, tuple(parts)), ""

    def statement(word: str, rest: str) -> Node:
        if word == "for":
            read = _Expression(rest)
            name = read.name()
            read.need("in")
            items = read.whole()
            return Node("for", name, (items, block("endfor")[0]))
        if word == "generation":
            return Node("generation", None, (block("endgeneration")[0],))
        if word == "if":
            test = _Expression(rest).whole()
            then, end = block("elif", "else", "endif")
            if end.startswith("elif"):
                return Node("if", None, (test, then, statement("if", end[5:])))
            return Node("if", None, (test, then, block("endif")[0] if end == "else" else Node("block")))
        raise TemplateError(f"unknown statement {word!r}")

    return block()[0]


def _plus(a, b):
    if isinstance(a, str) and isinstance(b, str) or isinstance(a, int) and isinstance(b, int):
        return a + b
    raise TemplateError("+ joins two texts or two numbers")


OPERATIONS = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": _plus,
              "in": lambda a, b: a in b if isinstance(b, (str, dict, list)) else False}


def _shown(value) -> str:
    return "" if value is None else str(value)


FILTERS = {"trim": lambda v: _shown(v).strip(), "upper": lambda v: _shown(v).upper(),
           "lower": lambda v: _shown(v).lower()}


def fold(node: Node) -> Node:
    """The tree with everything computed that doesn't depend on the data."""
    parts = tuple(fold(p) for p in node.parts)
    fixed = bool(parts) and all(p.kind == "constant" for p in parts)
    if node.kind in OPERATIONS and fixed:
        return Node("constant", OPERATIONS[node.kind](parts[0].value, parts[1].value))
    if node.kind == "filter" and fixed and node.value in FILTERS:
        return Node("constant", FILTERS[node.value](parts[0].value))
    if node.kind == "not" and fixed:
        return Node("constant", not parts[0].value)
    if node.kind in ("and", "or") and parts[0].kind == "constant":
        return parts[1] if bool(parts[0].value) == (node.kind == "and") else parts[0]
    if node.kind == "print" and fixed:
        return Node("text", _shown(parts[0].value))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "block":
        flat: list[Node] = []
        for part in parts:
            for p in part.parts if part.kind == "block" else (part,):
                if p.kind == "text" and flat and flat[-1].kind == "text":
                    flat[-1] = Node("text", flat[-1].value + p.value)
                else:
                    flat.append(p)
        parts = tuple(flat)
    return Node(node.kind, node.value, parts)


def _value(node: Node, filters: dict[str, Callable]) -> Callable[[dict], object]:
    """A closure that computes an expression."""
    below = [_value(p, filters) for p in node.parts]
    if node.kind == "constant":
        return lambda scope, value=node.value: value
    if node.kind == "name":
        return lambda scope, name=node.value: scope.get(name)
    if node.kind == "get":
        def get(scope, of=below[0], key=below[1]):
            value, at = of(scope), key(scope)
            if isinstance(value, dict):
                return value.get(at)
            if isinstance(value, list) and isinstance(at, int) and at < len(value):
                return value[at]
            return None
        return get
    if node.kind == "and":
        return lambda scope, a=below[0], b=below[1]: a(scope) and b(scope)
    if node.kind == "or":
        return lambda scope, a=below[0], b=below[1]: a(scope) or b(scope)
    if node.kind == "not":
        return lambda scope, a=below[0]: not a(scope)
    if node.kind == "filter":
        if node.value not in filters:
            raise TemplateError(f"unknown filter {node.value!r}")
        return lambda scope, f=filters[node.value], a=below[0]: f(a(scope))
    return lambda scope, f=OPERATIONS[node.kind], a=below[0], b=below[1]: f(a(scope), b(scope))


def _action(node: Node, filters: dict[str, Callable]) -> Callable[[dict, Output], None]:
    """A closure that writes a part of the template."""
    if node.kind == "text":
        return lambda scope, out, text=node.value: out.add(text)
    if node.kind == "print":
        return lambda scope, out, value=_value(node.parts[0], filters): out.add(_shown(value(scope)))
    if node.kind == "block":
        def run(scope, out, actions=tuple(_action(p, filters) for p in node.parts)):
            for action in actions:
                action(scope, out)
        return run
    if node.kind == "generation":
        def mark(scope, out, inner=_action(node.parts[0], filters)):
            start = out.size
            inner(scope, out)
            out.marks.append((start, out.size))
        return mark
    test = _value(node.parts[0], filters)
    if node.kind == "if":
        def choose(scope, out, then=_action(node.parts[1], filters), other=_action(node.parts[2], filters)):
            (then if test(scope) else other)(scope, out)
        return choose

    def repeat(scope, out, name=node.value, inner=_action(node.parts[1], filters)):
        items = test(scope) or []
        if not isinstance(items, list):
            raise TemplateError("for needs a list")
        for i, item in enumerate(items):
            loop = {"index": i + 1, "index0": i, "first": i == 0, "last": i == len(items) - 1}
            inner({**scope, name: item, "loop": loop}, out)
    return repeat


def compile_template(source: str, escape: Callable[[str], str] = str) -> Callable[[dict], Output]:
    """A function from the data to the output; ``escape`` is what ``|escape`` does to a text."""
    action = _action(fold(parse(source)), {**FILTERS, "escape": lambda v: escape(_shown(v))})

    def render(scope: dict) -> Output:
        out = Output()
        action(scope, out)
        return out
    return render
