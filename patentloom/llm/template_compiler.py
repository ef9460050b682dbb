"""Chat template compiler: folds constants, then compiles the syntax tree to Python closures.

Templates are sandboxed by construction. They can access only strings, numbers, lists and plain
mappings; ``a.b`` looks up a key and never an attribute; only the fixed operations below can be
called; and an unknown name or filter is a compile-time error.
"""

from __future__ import annotations

import inspect
import operator
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from patentloom.llm.template_syntax import EMPTY, Node, TemplateError, parse

Scope = dict[str, Any]
Closure = Callable[[Scope, "Rendering"], Any]

_RUNTIME_VALUE = object()


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, str | tuple) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return None


_OPERATIONS: dict[str, Callable[..., Any]] = {
    "or": lambda left, right: left or right,
    "and": lambda left, right: left and right,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "%": lambda left, right: operator.index(left) % operator.index(right),
    "[]": _get_item,
    "list": lambda *items: items,
    "|capitalize": lambda text: _to_text(text).capitalize(),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|length": len,
    "|lower": lambda text: _to_text(text).lower(),
    "|replace": lambda text, old, new: _to_text(text).replace(old, new),
    "|trim": lambda text: _to_text(text).strip(),
    "|upper": lambda text: _to_text(text).upper(),
}


class Rendering:
    """Output buffer that tracks the text spans written inside ``generation`` blocks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        """Append text."""
        self.parts.append(text)
        self.length += len(text)

    def mark_from(self, start: int) -> None:
        """Record a span from ``start`` to the end of the buffer, replacing any nested spans."""
        while self.spans and self.spans[-1][0] >= start:
            self.spans.pop()
        if self.length > start:
            self.spans.append((start, self.length))


class ChatTemplate:
    """A compiled chat template.

    A template must have one top-level ``{% for message in messages %}`` loop and must not reference
    ``messages`` anywhere else. The loop body can access the message's ``role`` and ``content``, and
    ``loop.index``, ``index0``, ``length``, ``first`` and ``last``. Any range of turns can therefore
    be rendered independently, and a long conversation can be split across tasks.

    Args:
        source: The template source.
        constants: Values for the template's free variables, such as ``bos_token``.
        escape: The function that implements the ``escape`` filter.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, str | int | bool | None] | None = None,
        escape: Callable[[str], str] = str,
    ) -> None:
        operations = _OPERATIONS | {"|escape": lambda text: escape(_to_text(text))}
        self.tree = _fold_constants(
            parse(source), {**(constants or {}), "messages": _RUNTIME_VALUE}, operations
        )
        prefix, loop, suffix = _split_at_message_loop(self.tree)
        self._message_name = loop.value
        self._before, self._turn, self._after = (
            _compile_node(node, operations)
            for node in (prefix, loop.children[1], suffix)
        )

    def render_turn(
        self, out: Rendering, role: str, content: str, index: int, turns: int
    ) -> None:
        """Render turn ``index`` of ``turns``, adding the prefix if first and the suffix if last."""
        if index == 0:
            self._before({}, out)
        message = {"role": role, "content": content}
        self._turn(
            {"loop": _loop_state(index, turns), self._message_name: message}, out
        )
        if index == turns - 1:
            self._after({}, out)


def _loop_state(index: int, length: int) -> Scope:
    return {
        "index0": index,
        "index": index + 1,
        "length": length,
        "first": index == 0,
        "last": index == length - 1,
    }


def _fold_constants(
    node: Node, known: Scope, operations: Mapping[str, Callable]
) -> Node:
    """Evaluate constant expressions, eliminate dead branches, and check that names are defined."""
    fold = partial(_fold_constants, known=known, operations=operations)
    match node:
        case Node("constant"):
            return node
        case Node("name", name):
            if name not in known:
                raise TemplateError(f"unknown name {name!r}")
            return (
                node if known[name] is _RUNTIME_VALUE else Node("constant", known[name])
            )
        case Node("apply", name, operands):
            return _fold_operation(name, tuple(map(fold, operands)), operations)
        case Node("if", _, (condition, then_branch, else_branch)):
            condition = fold(condition)
            if condition.kind == "constant":
                return fold(then_branch if condition.value else else_branch)
            return Node("if", None, (condition, fold(then_branch), fold(else_branch)))
        case Node("set", name, (value, body)):
            value = fold(value)
            if value.kind == "constant":
                return fold(body, known=known | {name: value.value})
            return Node(
                "set", name, (value, fold(body, known=known | {name: _RUNTIME_VALUE}))
            )
        case Node("for", name, (items, body)):
            loop_scope = known | {name: _RUNTIME_VALUE, "loop": _RUNTIME_VALUE}
            return Node("for", name, (fold(items), fold(body, known=loop_scope)))
        case Node("block", _, statements):
            return _flatten_block(tuple(map(fold, statements)))
    return node._replace(children=tuple(map(fold, node.children)))


def _fold_operation(
    name: str, operands: tuple[Node, ...], operations: Mapping[str, Callable]
) -> Node:
    if name not in operations:
        raise TemplateError(f"unknown filter {name[1:]!r}")
    try:
        inspect.signature(operations[name]).bind(*operands)
        if all(operand.kind == "constant" for operand in operands):
            return Node(
                "constant", operations[name](*(operand.value for operand in operands))
            )
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"cannot apply {name}: {error}") from error
    return Node("apply", name, operands)


def _flatten_block(statements: tuple[Node, ...]) -> Node:
    """Flatten nested blocks into one and merge adjacent constant outputs."""
    flattened: list[Node] = []
    for node in statements:
        for statement in node.children if node.kind == "block" else (node,):
            text = _constant_text(statement)
            if text is None:
                flattened.append(statement)
            elif text:
                prefix = (
                    _constant_text(flattened.pop())
                    if flattened and _constant_text(flattened[-1])
                    else ""
                )
                flattened.append(
                    Node("output", None, (Node("constant", prefix + text),))
                )
    return Node("block", None, tuple(flattened))


def _constant_text(statement: Node) -> str | None:
    is_constant = (
        statement.kind == "output" and statement.children[0].kind == "constant"
    )
    return _to_text(statement.children[0].value) if is_constant else None


def _split_at_message_loop(tree: Node) -> tuple[Node, Node, Node]:
    """Split the tree around the top-level ``messages`` loop into ``(prefix, loop, suffix)``."""
    messages_node = Node("name", "messages")

    def count_references(node: Node) -> int:
        return (node == messages_node) + sum(map(count_references, node.children))

    for index, statement in enumerate(tree.children):
        if (
            statement.kind == "for"
            and statement.children[0] == messages_node
            and count_references(tree) == 1
        ):
            prefix = tree.children[:index]
            suffix = tree.children[index + 1 :]
            return (
                EMPTY._replace(children=prefix),
                statement,
                EMPTY._replace(children=suffix),
            )
    raise TemplateError("messages must be used once, by a loop at the top level")


def _compile_node(node: Node, operations: Mapping[str, Callable]) -> Closure:
    """Compile a node to a closure that evaluates an expression or renders a statement."""
    value = node.value
    match node.kind, [_compile_node(child, operations) for child in node.children]:
        case "constant", []:
            return lambda scope, out: value
        case "name", []:
            return lambda scope, out: scope[value]
        case "apply", [left, right] if value == "and":
            return lambda scope, out: left(scope, out) and right(scope, out)
        case "apply", [left, right] if value == "or":
            return lambda scope, out: left(scope, out) or right(scope, out)
        case "apply", operands:
            operation = operations[value]
            return lambda scope, out: operation(
                *[operand(scope, out) for operand in operands]
            )
        case "if", [condition, then_branch, else_branch]:
            return lambda scope, out: (
                then_branch if condition(scope, out) else else_branch
            )(scope, out)
        case "output", [expression]:
            return lambda scope, out: out.write(_to_text(expression(scope, out)))
        case "set", [expression, body]:
            return lambda scope, out: body(scope | {value: expression(scope, out)}, out)
        case "for", [items, body]:
            return _compile_loop(value, items, body)
        case "generation", [body]:
            return _compile_loss_span(body)
        case _, statements:
            return lambda scope, out: [
                statement(scope, out) for statement in statements
            ]


def _compile_loop(loop_var: str, items: Closure, body: Closure) -> Closure:
    def render_loop(scope: Scope, out: Rendering) -> None:
        values = items(scope, out) or ()
        for index, item in enumerate(values):
            body(scope | {"loop": _loop_state(index, len(values)), loop_var: item}, out)

    return render_loop


def _compile_loss_span(body: Closure) -> Closure:
    def render_loss_span(scope: Scope, out: Rendering) -> None:
        start = out.length
        body(scope, out)
        out.mark_from(start)

    return render_loss_span
