"""Parser that builds a syntax tree from a chat template written in a small Jinja-like language.

::

    {{ expression }}                                     {# comment #}
    {% if e %} ... {% elif e %} ... {% else %} ... {% endif %}
    {% for name in e %} ... {% endfor %}                 {% set name = e %}
    {% generation %} ... {% endgeneration %}

Expressions support strings, integers, ``true``, ``false``, ``none``, lists, variables, ``a.b``,
``a[b]``, ``a | filter(b)``, the operators below, and ``a if condition else b``. A ``-`` just inside
a tag delimiter strips the whitespace on that side of the tag.
"""

from __future__ import annotations

import re
from typing import Any, NamedTuple

_STRING = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_INSIDE = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(rf"(\{{\{{{_INSIDE}\}}\}}|\{{%{_INSIDE}%\}}|\{{#.*?#\}})", re.DOTALL)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_STRING_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_CONSTANTS = {"true": True, "false": False, "none": None}

# Operators from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-", "~"),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses something the sandbox does not allow."""


class Node(NamedTuple):
    """A syntax tree node. ``value`` holds a constant, or the name of a variable or operation.

    Expression kinds are ``constant``, ``name``, ``apply`` and ``if``; statement kinds are
    ``block``, ``output``, ``if``, ``for``, ``set`` and ``generation``. The children of a ``set``
    are the assigned expression and the rest of the enclosing block, which is the variable's scope.
    """

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


EMPTY = Node("block")


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    parser = _StatementParser(source)
    return parser.block(closers=())


def _apply(operation: str, *operands: Node) -> Node:
    return Node("apply", operation, operands)


class _TagParser:
    """Recursive descent parser for the contents of a single tag."""

    def __init__(self, text: str) -> None:
        self._text = text.strip()
        self._tokens = _TOKEN.findall(text)[::-1]

    def peek(self) -> str:
        return self._tokens[-1] if self._tokens else ""

    def accept(self, *tokens: str) -> str | None:
        return self._tokens.pop() if self.peek() in tokens else None

    def expect(self, *tokens: str) -> str:
        return self.accept(*tokens) or self._fail(" or ".join(tokens))

    def name(self) -> str:
        return (
            self._tokens.pop() if self.peek().isidentifier() else self._fail("a name")
        )

    def end(self) -> None:
        if self._tokens:
            self._fail("the end of the tag")

    def last_expression(self) -> Node:
        expression = self._expression()
        self.end()
        return expression

    def _fail(self, wanted: str) -> str:
        raise TemplateError(
            f"expected {wanted}, not {self.peek()!r}, in {self._text!r}"
        )

    def _expression(self) -> Node:
        value = self._operation(0)
        if not self.accept("if"):
            return value
        condition = self._operation(0)
        else_branch = self._expression() if self.accept("else") else Node("constant")
        return Node("if", None, (condition, value, else_branch))

    def _operation(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._with_suffixes(self._atom())
        if "not" in _PRECEDENCE_LEVELS[level]:
            negated = self.accept("not")
            return (
                _apply("not", self._operation(level))
                if negated
                else self._operation(level + 1)
            )
        left = self._operation(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            left = _apply(operator, left, self._operation(level + 1))
        return left

    def _with_suffixes(self, value: Node) -> Node:
        while postfix_op := self.accept(".", "[", "|"):
            if postfix_op == ".":
                value = _apply("[]", value, Node("constant", self.name()))
            elif postfix_op == "[":
                value = _apply("[]", value, self._expression())
                self.expect("]")
            else:
                name = self.name()
                value = _apply(
                    f"|{name}", value, *(self._list(")") if self.accept("(") else ())
                )
        return value

    def _atom(self) -> Node:
        token = self.peek()
        if self.accept("("):
            expression = self._expression()
            self.expect(")")
            return expression
        if self.accept("["):
            return _apply("list", *self._list("]"))
        if self.accept("-"):
            return _apply("-", Node("constant", 0), self._atom())
        if re.fullmatch(_STRING, token, re.DOTALL):
            raw_text = self._tokens.pop()[1:-1]
            text = re.sub(
                r"(?s)\\(.)", lambda m: _STRING_ESCAPES.get(m[1], m[1]), raw_text
            )
            return Node("constant", text)
        if token.isdecimal():
            return Node("constant", int(self._tokens.pop()))
        name = self.name()
        return (
            Node("constant", _CONSTANTS[name])
            if name in _CONSTANTS
            else Node("name", name)
        )

    def _list(self, end_token: str) -> list[Node]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return items


class _StatementParser:
    """Parser that groups a template's literal text, output tags and statements into nested blocks."""

    def __init__(self, source: str) -> None:
        parts = ["", *_TAG.split(source), ""]
        self._items: list[Node | _TagParser] = []
        for prev_tag, text, tag in zip(
            parts[::2], parts[1::2], parts[2::2], strict=False
        ):
            if re.search(r"\{[{%#]", text):
                raise TemplateError(f"unclosed tag in {text!r}")
            text = text.lstrip() if prev_tag[-3:-2] == "-" else text
            text = text.rstrip() if tag[2:3] == "-" else text
            self._items.append(Node("output", None, (Node("constant", text),)))
            tag_parser = _TagParser(tag[2:-2].removeprefix("-").removesuffix("-"))
            if tag.startswith("{{"):
                self._items.append(
                    Node("output", None, (tag_parser.last_expression(),))
                )
            elif tag.startswith("{%"):
                self._items.append(tag_parser)
        self._items.reverse()

    def block(self, closers: tuple[str, ...]) -> Node:
        """Parse up to a tag in ``closers`` without consuming it, or to the end if none are given."""
        statements = []
        while self._items:
            if (
                isinstance(self._items[-1], _TagParser)
                and self._items[-1].peek() in closers
            ):
                return Node("block", None, tuple(statements))
            item = self._items.pop()
            statements.append(
                self._statement(item, closers) if isinstance(item, _TagParser) else item
            )
        if closers:
            raise TemplateError(f"{closers[-1]} is missing")
        return Node("block", None, tuple(statements))

    def _closed_block(self, end_keyword: str) -> Node:
        body = self.block((end_keyword,))
        tag = self._items.pop()
        tag.expect(end_keyword)
        tag.end()
        return body

    def _statement(self, tag: _TagParser, closers: tuple[str, ...]) -> Node:
        keyword = tag.expect("if", "for", "set", "generation")
        if keyword == "if":
            return self._branches(tag)
        if keyword == "generation":
            tag.end()
            return Node(keyword, None, (self._closed_block("endgeneration"),))
        name = tag.name()
        tag.expect("in" if keyword == "for" else "=")
        value = tag.last_expression()
        body = self._closed_block("endfor") if keyword == "for" else self.block(closers)
        return Node(keyword, name, (value, body))

    def _branches(self, tag: _TagParser) -> Node:
        condition = tag.last_expression()
        body = self.block(("elif", "else", "endif"))
        next_tag = self._items.pop()
        keyword = next_tag.name()
        if keyword == "elif":
            return Node("if", None, (condition, body, self._branches(next_tag)))
        next_tag.end()
        else_branch = self._closed_block("endif") if keyword == "else" else EMPTY
        return Node("if", None, (condition, body, else_branch))
