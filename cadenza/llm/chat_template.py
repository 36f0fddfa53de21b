"""A small, closed template language for chat formats, compiled to Python closures.

A template is text with ``{{ value }}``, ``{% for x in list %}``, ``{% if test %}``, ``{% elif test %}``, ``{% else %}`` and
``{% generation %}``, each block ended by ``{% end... %}``.  What a model shall learn to write stands between the
generation marks.  Values are constants, names, fields (``message.role``), ``==``, ``!=``, ``in``, ``and``, ``or``, ``not``, ``+`` and
filters (``message.text | escape``; ``+`` goes before them).  Nothing else can be reached: fields are read from dictionaries only, and only the
given filters can be called.

The source becomes a syntax tree.  Parts that don't depend on the data are worked out once, and tests with
a known answer leave only the branch taken.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Mapping
from typing import Any

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b}

Render = Callable[[dict[str, Any]], tuple[str, list[tuple[int, int]]]]


class TemplateError(ValueError):
    """The template isn't well formed or uses something that the language doesn't have."""


class _Fixed:
    """A value or a piece of text that is known before any data is."""

    def __init__(self, value: Any):
        self.value = value

    def __call__(self, scope: dict[str, Any]) -> Any:
        return self.value


def _folded(make: Callable[..., Any], *parts: Callable) -> Callable:
    """``make`` applied to the values of the parts; done at once if all of them are fixed."""
    if all(isinstance(p, _Fixed) for p in parts):
        return _Fixed(make(*[p.value for p in parts]))
    return lambda scope: make(*[p(scope) for p in parts])


def _field(value: Any, name: str) -> Any:
    if not isinstance(value, dict) or name not in value:
        raise TemplateError(f"no field {name!r}")
    return value[name]


def _value(node: ast.expr, filters: Mapping[str, Callable[[str], str]], fixed: Mapping[str, Any]) -> Callable:
    """The closure that works out an expression."""
    def part(x: ast.expr) -> Callable:
        return _value(x, filters, fixed)

    match node:
        case ast.Constant(value=str() | int() | None as value):
            return _Fixed(value)
        case ast.Name(id=name):
            return _Fixed(fixed[name]) if name in fixed else lambda scope: _field(scope, name)
        case ast.Attribute(value=owner, attr=name):
            return _folded(lambda x: _field(x, name), part(owner))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            return _folded(filters[name], part(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _folded(operator.add, part(left), part(right))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            return _folded(_COMPARE[type(op)], part(left), part(right))
        case ast.UnaryOp(op=ast.Not(), operand=x):
            return _folded(operator.not_, part(x))
        case ast.BoolOp(op=op, values=values):
            first, rest = part(values[0]), values[1:]
            if not rest:
                return first
            other, stop = part(ast.BoolOp(op=op, values=rest)), isinstance(op, ast.Or)
            if isinstance(first, _Fixed):
                return first if bool(first.value) == stop else other
            return lambda scope: value if bool(value := first(scope)) == stop else other(scope)
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _tokens(source: str) -> list[tuple[str, str]]:
    """Pieces of text, values and tags, in order."""
    out, at = [], 0
    for m in _TAG.finditer(source):
        out += [("text", source[at:m.start()]), ("value", m[1].strip()) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    return [*out, ("text", source[at:])]


def parse(source: str) -> list[tuple]:
    """The syntax tree: ``text``, ``value``, ``for``, ``if`` and ``generation`` nodes, blocks with lists of nodes."""
    def expression(text: str) -> ast.expr:
        try:
            return ast.parse(text, mode="eval").body
        except SyntaxError as error:
            raise TemplateError(f"can't read {text!r}") from error

    root: list[tuple] = []
    open_blocks, into = [], root  # of each open block: its name and where its parent goes on
    for kind, text in _tokens(source):
        word, _, rest = text.partition(" ") if kind == "tag" else (kind, "", text)
        if kind == "text":
            into.append(("text", text))
        elif kind == "value":
            into.append(("value", expression(text)))
        elif word in ("for", "if", "generation"):
            body: list[tuple] = []
            if word == "for":
                name, found, items = rest.partition(" in ")
                if not found or not name.strip().isidentifier():
                    raise TemplateError(f"can't read {text!r}")
                node = ("for", name.strip(), expression(items.strip()), body)
            else:
                node = ("if", [(expression(rest), body)]) if word == "if" else ("generation", body)
            into.append(node)
            open_blocks.append((word, into))
            into = body
        elif word in ("elif", "else") and open_blocks and open_blocks[-1][0] == "if":
            body = []
            open_blocks[-1][1][-1][1].append((expression(rest) if word == "elif" else ast.Constant(True), body))
            into = body
        elif open_blocks and word == f"end{open_blocks[-1][0]}":
            into = open_blocks.pop()[1]
        else:
            raise TemplateError(f"unexpected {text!r}")
    if open_blocks:
        raise TemplateError(f"{open_blocks[-1][0]} has no end")
    return root


class _Page:
    """What has been written so far, and the spans between generation marks."""

    def __init__(self):
        self.parts, self.length, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _writer(nodes: list[tuple], filters: Mapping, fixed: Mapping[str, Any]) -> list[Callable | str]:
    """The steps that write these nodes: fixed text, joined where it meets, and closures."""
    steps: list[Callable | str] = []

    def add(step: Callable | str) -> None:
        if isinstance(step, str) and steps and isinstance(steps[-1], str):
            steps[-1] += step
        elif step != "":
            steps.append(step)

    def value_step(value: Callable) -> Callable:
        return lambda scope, page: page.write(str(value(scope)))

    def for_step(name: str, items: Callable, run: Callable) -> Callable:
        def step(scope: dict[str, Any], page: _Page) -> None:
            for item in items(scope):
                run({**scope, name: item}, page)
        return step

    def if_step(branches: list[tuple[Callable, Callable]]) -> Callable:
        def step(scope: dict[str, Any], page: _Page) -> None:
            for test, run in branches:
                if test(scope):
                    return run(scope, page)
        return step

    def generation_step(run: Callable) -> Callable:
        def step(scope: dict[str, Any], page: _Page) -> None:
            start = page.length
            run(scope, page)
            page.spans.append((start, page.length))
        return step

    for kind, *node in nodes:
        if kind == "text":
            add(node[0])
        elif kind == "value":
            value = _value(node[0], filters, fixed)
            add(str(value.value) if isinstance(value, _Fixed) else value_step(value))
        elif kind == "for":
            name, items, body = node
            inner = {k: v for k, v in fixed.items() if k != name}
            add(for_step(name, _value(items, filters, fixed), _run(_writer(body, filters, inner))))
        elif kind == "generation":
            add(generation_step(_run(_writer(node[0], filters, fixed))))
        else:
            branches = []
            for test, body in node[0]:
                test, own = _value(test, filters, fixed), _writer(body, filters, fixed)
                if isinstance(test, _Fixed) and not test.value:
                    continue
                if isinstance(test, _Fixed) and not branches:
                    for step in own:
                        add(step)
                    break
                branches.append((test, _run(own)))
                if isinstance(test, _Fixed):
                    break
            if branches:
                add(if_step(branches))
    return steps


def _run(steps: list[Callable | str]) -> Callable[[dict[str, Any], _Page], None]:
    def run(scope: dict[str, Any], page: _Page) -> None:
        for step in steps:
            page.write(step) if isinstance(step, str) else step(scope, page)
    return run


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]], **fixed: Any) -> Render:
    """A function from the template's data to its text and the spans (start, end) between generation marks.

    ``fixed`` names get their values here, so what depends on them alone is worked out once.
    """
    run = _run(_writer(parse(source), filters, fixed))

    def render(data: dict[str, Any]) -> tuple[str, list[tuple[int, int]]]:
        page = _Page()
        run(data, page)
        return "".join(page.parts), page.spans

    return render
