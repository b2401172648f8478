"""Compile chat templates: parse to a syntax tree, fold constants, then build nested closures.

A template consists of a header, one ``{% for message in messages %}`` loop and a footer. Besides
text, it may contain ``{{ expression }}``, ``{% if %}`` with ``elif`` and ``else``,
``{# comments #}``, and ``{% generation %}`` blocks marking the text a model is trained to generate.
A ``-`` just inside a tag strips the whitespace on that side.

Expressions are sandboxed to literals, the given constants, ``message.role`` and ``.content``,
``loop.index``, ``.index0``, ``.length``, ``.first`` and ``.last``, the operators and filters listed
below, and ``a if b else c``. Anything else is rejected, and source is never executed as Python.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_FIELDS = {
    "message": {"role", "content"},
    "loop": {"index", "index0", "length", "first", "last"},
}
_FILTERS = {"trim": str.strip, "length": len}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Mod: lambda a, b: operator.index(a) % b,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.Gt: operator.gt,
    ast.In: lambda a, b: a in b,
    ast.And: lambda a, b: a and b,
    ast.Or: lambda a, b: a or b,
    ast.Not: operator.not_,
}

Turn = Mapping[str, Any]


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a construct the sandbox does not allow."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Branch:
    test: Constant | Field | Call
    then: list
    otherwise: list


@dataclass(frozen=True)
class Generation:
    body: list


Node = Constant | Field | Call | Branch | Generation


@dataclass
class Output:
    """Rendered text and its generation spans, measured in code points."""

    parts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def compile_template(
    source: str, constants: Mapping[str, Any]
) -> Callable[[Turn, Output], None]:
    """Return a per-turn renderer that adds the header to the first turn and footer to the last."""
    return _compile_nodes(fold_constants(parse(source, constants)))


def parse(source: str, constants: Mapping[str, Any]) -> list[Node]:
    """Parse a template into the syntax tree for a single turn."""
    tokens = _tokenize(source)

    def parse_block(*end_tags: str) -> tuple[list[Node], str, str]:
        nodes = []
        for keyword, content in tokens:
            if keyword in end_tags:
                return nodes, keyword, content
            if keyword == "(text)":
                nodes.append(Constant(content))
            elif keyword == "(value)":
                nodes.append(_parse_expression(content, constants))
            elif keyword == "if":
                nodes.append(parse_branch(content))
            elif keyword == "generation":
                nodes.append(Generation(parse_block("endgeneration")[0]))
            else:
                break
        raise TemplateError(f"expected {' or '.join(end_tags)}, found {keyword}")

    def parse_branch(test: str) -> Branch:
        then, end_tag, content = parse_block("elif", "else", "endif")
        if end_tag == "elif":
            return Branch(
                _parse_expression(test, constants), then, [parse_branch(content)]
            )
        otherwise = parse_block("endif")[0] if end_tag == "else" else []
        return Branch(_parse_expression(test, constants), then, otherwise)

    header, _, loop_clause = parse_block("for")
    if loop_clause.split() != ["message", "in", "messages"]:
        raise TemplateError("the loop must be 'for message in messages'")
    body = parse_block("endfor")[0]
    footer = parse_block("(end)")[0]
    return [
        Branch(Field("first"), header, []),
        *body,
        Branch(Field("last"), footer, []),
    ]


def fold_constants(nodes: list[Node]) -> list[Node]:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text nodes."""
    folded = []
    for node in (
        simplified for original in nodes for simplified in _fold_node(original)
    ):
        if isinstance(node, Constant) and folded and isinstance(folded[-1], Constant):
            node = Constant(f"{folded.pop().value}{node.value}")
        folded.append(node)
    return [node for node in folded if node != Constant("")]


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    source = re.sub(r"-([}%#]\})\s*", r"\1", re.sub(r"\s*(\{[{%#])-", r"\1", source))
    for index, token in enumerate(_TAG.split(source)):
        if index % 2 == 0:
            if re.search(r"\{[{%#]", token):
                raise TemplateError(f"a tag is not closed in {token!r}")
            yield "(text)", token
        elif token[1] == "{":
            yield "(value)", token[2:-2]
        elif token[1] == "%":
            yield token[2:-2].strip().partition(" ")[::2]
    yield "(end)", ""


def _parse_expression(source: str, constants: Mapping[str, Any]) -> Node:
    def build_call(op: ast.AST, *operands: Node) -> Node:
        if type(op) not in _OPERATORS:
            raise TemplateError(f"an operator is not allowed in {source!r}")
        return Call(_OPERATORS[type(op)], operands)

    def convert(node: ast.AST) -> Node:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in constants:
                return Constant(constants[name])
            case ast.Attribute(ast.Name(owner), name) | ast.Subscript(
                ast.Name(owner), ast.Constant(name)
            ) if name in _FIELDS.get(owner, ()):
                return Field(name)
            case ast.List(items) | ast.Tuple(items):
                return Call(lambda *values: values, tuple(map(convert, items)))
            case ast.BinOp(value, ast.BitOr(), ast.Name(name)) if name in _FILTERS:
                return Call(_FILTERS[name], (convert(value),))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
                return build_call(op, convert(left), convert(right))
            case ast.BoolOp(op, operands):
                return reduce(lambda a, b: build_call(op, a, b), map(convert, operands))
            case ast.UnaryOp(op, operand):
                return build_call(op, convert(operand))
            case ast.IfExp(test, then, otherwise):
                operands = tuple(map(convert, (test, then, otherwise)))
                return Call(lambda condition, a, b: a if condition else b, operands)
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    try:
        return convert(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source!r}") from error


def _fold_node(node: Node) -> list[Node]:
    match node:
        case Call(function, arguments):
            arguments = tuple(_fold_node(argument)[0] for argument in arguments)
            if all(isinstance(argument, Constant) for argument in arguments):
                return [Constant(function(*(argument.value for argument in arguments)))]
            return [Call(function, arguments)]
        case Branch(test, then, otherwise):
            [test], then, otherwise = (
                _fold_node(test),
                fold_constants(then),
                fold_constants(otherwise),
            )
            if isinstance(test, Constant):
                return then if test.value else otherwise
            return then if then == otherwise else [Branch(test, then, otherwise)]
        case Generation(body):
            return [Generation(fold_constants(body))]
    return [node]


def _compile_expression(node: Node) -> Callable[[Turn], Any]:
    if isinstance(node, Constant):
        return lambda turn: node.value
    if isinstance(node, Field):
        return operator.itemgetter(node.name)
    function = node.function
    arguments = [_compile_expression(argument) for argument in node.arguments]
    return lambda turn: function(*[argument(turn) for argument in arguments])


def _compile_nodes(nodes: list[Node]) -> Callable[[Turn, Output], None]:
    renderers = [_compile_node(node) for node in nodes]

    def render(turn: Turn, output: Output) -> None:
        for renderer in renderers:
            renderer(turn, output)

    return renderers[0] if len(renderers) == 1 else render


def _compile_node(node: Node) -> Callable[[Turn, Output], None]:
    if isinstance(node, Branch):
        predicate = _compile_expression(node.test)
        render_then = _compile_nodes(node.then)
        render_else = _compile_nodes(node.otherwise)
        return lambda turn, output: (render_then if predicate(turn) else render_else)(
            turn, output
        )
    if isinstance(node, Generation):
        render_body = _compile_nodes(node.body)

        def render_generation(turn: Turn, output: Output) -> None:
            start = output.length
            render_body(turn, output)
            output.spans.append((start, output.length))

        return render_generation
    evaluate = _compile_expression(node)
    return lambda turn, output: output.write(str(evaluate(turn)))
