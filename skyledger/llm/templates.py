"""Compile sandboxed chat templates into Python closures.

A template is text with ``{{ expression }}``, ``{# comments #}`` and these statements::

    {% for message in messages %} ... {% endfor %}       exactly once, at the top level
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}             marks the training target
    {% set name = expression %}                          in scope until the end of its block

A ``-`` just inside a tag strips the whitespace on that side. Expressions support literals,
tuples, ``+ - %``, comparisons, ``in``, ``and``, ``or``, ``not``, ``a if test else b`` and calls to
caller-supplied functions. They can reference the caller's constants and ``n_turns``. The loop adds
``message.role``, ``message.text``, ``loop.index`` (0-based), ``loop.first`` and ``loop.last``.

Dotted names are plain lookup keys. There is no attribute access or source evaluation, so templates
cannot reach Python objects. All other syntax is rejected at compile time, as are templates whose
names expand to more than ``MAX_NODES`` nodes, which bounds the cost of rendering a turn.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import Any

MAX_NODES = 20_000

_TAG_PATTERN = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}|\{#(.*?)#\}", re.DOTALL)
_LOOP_VARIABLES = [
    "message.role",
    "message.text",
    "loop.index",
    "loop.first",
    "loop.last",
]
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda a, b: operator.index(a) % b,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree.

    Expression kinds are ``constant``, ``variable`` and ``call``, whose ``value`` is the constant,
    name or function. Statement kinds are ``output``, ``block``, ``loop`` and ``generation``.
    A ``choice`` has test, then and else children and can be an expression or a statement.
    """

    kind: str
    children: tuple["Node", ...] = ()
    value: Any = None

    def __post_init__(self) -> None:
        if self.size > MAX_NODES:
            raise TemplateError(f"the template expands to more than {MAX_NODES} nodes")

    @cached_property
    def size(self) -> int:
        """The number of nodes in this tree, counting shared nodes once per reference."""
        return 1 + sum(child.size for child in self.children)


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code-point spans of its generation blocks."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    def write(self, value: object) -> None:
        self.pieces.append(text := str(value))
        self.length += len(text)


Closure = Callable[[dict[str, Any], RenderBuffer], Any]


@dataclass(frozen=True)
class Template:
    """A compiled template, with closures that render the prefix, each turn and the suffix."""

    head: Closure
    turn: Closure
    tail: Closure

    def render(
        self, turns: list[tuple[str, str]], first_index: int, n_turns: int
    ) -> RenderBuffer:
        """Render a slice of ``(role, text)`` turns from a conversation of ``n_turns`` turns."""
        buffer = RenderBuffer()
        scope = {"n_turns": n_turns}
        if first_index == 0:
            self.head(scope, buffer)
        for index, (role, text) in enumerate(turns, first_index):
            scope.update(
                zip(
                    _LOOP_VARIABLES,
                    (role, text, index, index == 0, index == n_turns - 1),
                )
            )
            self.turn(scope, buffer)
        if first_index + len(turns) == n_turns:
            self.tail(scope, buffer)
        return buffer


def compile_template(
    source: str, constants: Mapping[str, Any], functions: Mapping[str, Callable]
) -> Template:
    """Parse a template, fold its constants and generate its closures. Functions must be pure."""
    body = fold(parse(source, constants, functions)).children
    loop_indices = [i for i, node in enumerate(body) if node.kind == "loop"]
    if len(loop_indices) != 1:
        raise TemplateError("a template must loop over the messages exactly once")
    (loop_index,) = loop_indices
    sections = body[:loop_index], body[loop_index].children, body[loop_index + 1 :]
    return Template(*[_compile_node(Node("block", section)) for section in sections])


def parse(
    source: str, constants: Mapping[str, Any], functions: Mapping[str, Callable]
) -> Node:
    """Parse a template into a syntax tree with all names resolved."""
    symbols = {name: Node("constant", value=value) for name, value in constants.items()}
    symbols |= {
        f"{name}()": Node("call", value=function)
        for name, function in functions.items()
    }
    return _parse_block(
        _tokenize(source), symbols | _make_variable_nodes("n_turns"), "end of template"
    )[0]


def _make_variable_nodes(*names: str) -> dict[str, Node]:
    return {name: Node("variable", value=name) for name in names}


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(keyword, content)`` tokens from the template source."""
    offset, strip_next = 0, False
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[offset : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        tag_body = tag[tag.lastindex] if tag else ""
        text = text.lstrip() if strip_next else text
        yield "plain text", text.rstrip() if tag_body.startswith("-") else text
        if tag:
            offset = tag.end()
            strip_next = tag_body.endswith("-")
            tag_body = tag_body.removeprefix("-").removesuffix("-").strip()
            if tag.lastindex == 1:
                yield "{{", tag_body
            elif tag.lastindex == 2:
                yield re.fullmatch(r"(\w*)\s*(.*)", tag_body, re.DOTALL).groups()
    yield "end of template", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], symbols: dict[str, Node], *terminators: str
) -> tuple[Node, str, str]:
    """Parse up to a terminator and return the block, the terminator and the rest of its tag."""
    body = []
    while (token := next(tokens))[0] not in terminators:
        match token:
            case "plain text", text:
                body.append(Node("output", (Node("constant", value=text),)))
            case "{{", source:
                body.append(Node("output", (_parse_expression(source, symbols),)))
            case "set", binding if parts := re.fullmatch(
                r"(\w+)\s*=(.+)", binding, re.DOTALL
            ):
                symbols = symbols | {parts[1]: _parse_expression(parts[2], symbols)}
            case "if", test:
                body.append(_parse_conditional(tokens, symbols, test))
            case "generation", "":
                body.append(
                    Node(
                        "generation", _parse_block(tokens, symbols, "endgeneration")[:1]
                    )
                )
            case "for", "message in messages" if "end of template" in terminators:
                loop_symbols = symbols | _make_variable_nodes(*_LOOP_VARIABLES)
                body.append(
                    Node("loop", _parse_block(tokens, loop_symbols, "endfor")[:1])
                )
            case _:
                raise TemplateError(
                    f"found {' '.join(token).strip()!r} before {terminators[-1]!r}"
                )
    return Node("block", tuple(body)), *token


def _parse_conditional(
    tokens: Iterator[tuple[str, str]], symbols: dict[str, Node], test: str
) -> Node:
    then, terminator, rest = _parse_block(tokens, symbols, "elif", "else", "endif")
    otherwise = Node("block")
    if terminator == "elif":
        otherwise = _parse_conditional(tokens, symbols, rest)
    elif terminator == "else":
        otherwise = _parse_block(tokens, symbols, "endif")[0]
    return Node("choice", (_parse_expression(test, symbols), then, otherwise))


def _parse_expression(source: str, symbols: dict[str, Node]) -> Node:
    def make_call(function: Callable, *arguments: ast.expr) -> Node:
        return Node("call", tuple(map(convert, arguments)), function)

    def convert(expr: ast.expr) -> Node:
        match expr:
            case ast.Constant(str() | int() as value):
                return Node("constant", value=value)
            case ast.Name() | ast.Attribute() if ast.unparse(expr) in symbols:
                return symbols[ast.unparse(expr)]
            case ast.Call(ast.Name(name), arguments, []) if f"{name}()" in symbols:
                return make_call(symbols[f"{name}()"].value, *arguments)
            case ast.Tuple(items):
                return make_call(lambda *values: values, *items)
            case ast.UnaryOp(op, a) if type(op) in _OPERATORS:
                return make_call(_OPERATORS[type(op)], a)
            case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if (
                type(op) in _OPERATORS
            ):
                return make_call(_OPERATORS[type(op)], a, b)
            case ast.IfExp(test, then, otherwise):
                return Node(
                    "choice", (convert(test), convert(then), convert(otherwise))
                )
            case ast.BoolOp(ast.And(), operands):
                return reduce(
                    lambda acc, x: Node("choice", (x, acc, x)),
                    map(convert, operands[::-1]),
                )
            case ast.BoolOp(ast.Or(), operands):
                return reduce(
                    lambda acc, x: Node("choice", (x, x, acc)),
                    map(convert, operands[::-1]),
                )
        raise TemplateError(f"{ast.unparse(expr)!r} is unknown or not allowed here")

    try:
        return convert(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read {source!r}: {error.msg}") from error


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent constant text."""
    if node.kind == "choice":
        test, then, otherwise = node.children
        if (test := fold(test)).kind == "constant":
            return fold(then if test.value else otherwise)
        return Node("choice", (test, fold(then), fold(otherwise)))

    children = tuple(map(fold, node.children))
    if node.kind == "call" and all(child.kind == "constant" for child in children):
        try:
            return Node(
                "constant", value=node.value(*[child.value for child in children])
            )
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(f"a constant expression fails: {error}") from error
    if node.kind != "block":
        return Node(node.kind, children, node.value)

    body: list[Node] = []
    for child in children:
        for statement in child.children if child.kind == "block" else [child]:
            text = _get_constant_text(statement)
            if text and body and (prev_text := _get_constant_text(body[-1])):
                body[-1] = Node("output", (Node("constant", value=prev_text + text),))
            elif text != "":
                body.append(statement)
    return Node("block", tuple(body))


def _get_constant_text(statement: Node) -> str | None:
    is_constant = (
        statement.kind == "output" and statement.children[0].kind == "constant"
    )
    return str(statement.children[0].value) if is_constant else None


def _compile_node(node: Node) -> Closure:
    value = node.value
    child_fns = [_compile_node(child) for child in node.children]

    def render_block(scope: dict[str, Any], buffer: RenderBuffer) -> None:
        for fn in child_fns:
            fn(scope, buffer)

    def render_generation(scope: dict[str, Any], buffer: RenderBuffer) -> None:
        start, n_spans = buffer.length, len(buffer.spans)
        render_block(scope, buffer)
        buffer.spans[n_spans:] = [(start, buffer.length)]

    return {
        "constant": lambda scope, buffer: value,
        "variable": lambda scope, buffer: scope[value],
        "call": lambda scope, buffer: value(*[fn(scope, buffer) for fn in child_fns]),
        "choice": lambda scope, buffer: child_fns[
            1 if child_fns[0](scope, buffer) else 2
        ](scope, buffer),
        "output": lambda scope, buffer: buffer.write(child_fns[0](scope, buffer)),
        "block": render_block,
        "generation": render_generation,
    }[node.kind]
