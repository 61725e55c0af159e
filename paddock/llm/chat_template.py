"""Conversations rendered by compiled templates, with the spans that a model should learn.

A template is text with tags:

    {{ expression }}                              its value
    {% for name in expression %} ... {% end %}    once for each item; loop.first, loop.last, loop.index
    {% if expression %} ... {% else %} ... {% end %}
    {% generation %} ... {% end %}                marks what it renders as written by the model

Expressions have literals, names, fields (message.text), ``==``, ``!=``, ``in``, ``and``,
``or``, ``not``, ``+`` and the calls in FUNCTIONS. They reach nothing but the given values:
fields are looked up in dictionaries only. A template is parsed once into a tree, what is
constant in it is worked out, and each node becomes a Python closure.
"""

from __future__ import annotations

import ast
import functools
import operator
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b}


def escape(text: str | None) -> str:
    """Add a backslash to each "<|", also where backslashes stand between, so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(text: str | None) -> str:
    """Escape a value that must end at the end of a line."""
    return escape(text).replace("\\", "\\\\").replace("\n", "\\n")


def from_one_line(text: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text))


FUNCTIONS: dict[str, Callable] = {"escape": escape, "one_line": one_line, "trim": str.strip, "upper": str.upper, "length": len}
CHAT_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ one_line(message.role) }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ escape(message.text) }}{% end %}"
    "{% else %}{{ escape(message.text) }}{% end %}<|im_end|>\n{% end %}"
)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


class Output:
    """Rendered text and the spans under generation markers."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class Constant:
    """The value of an expression that depends on no name."""

    def __init__(self, value: object):
        self.value = value

    def __call__(self, scope: dict) -> object:
        return self.value


def _fold(function: Callable, *arguments: Callable) -> Callable:
    """An expression of a function; worked out now if its arguments are constant."""
    if all(isinstance(a, Constant) for a in arguments):
        return Constant(function(*(a({}) for a in arguments)))
    return lambda scope: function(*[a(scope) for a in arguments])


def _field(value: object, name: str) -> object:
    if not isinstance(value, dict):
        raise TypeError(f"only given values have fields: {name}")
    return value.get(name)


def compile_expression(source: str | ast.expr) -> Callable[[dict], object]:
    node = ast.parse(source.strip(), mode="eval").body if isinstance(source, str) else source
    match node:
        case ast.Constant(value=str() | int() | float() | None):
            return Constant(node.value)
        case ast.Name():
            return lambda scope: scope[node.id]
        case ast.Attribute():
            inner = compile_expression(node.value)
            return lambda scope: _field(inner(scope), node.attr)
        case ast.Compare(ops=[op]) if type(op) in COMPARISONS:
            return _fold(COMPARISONS[type(op)], compile_expression(node.left), compile_expression(node.comparators[0]))
        case ast.BinOp(op=ast.Add()):
            return _fold(operator.add, compile_expression(node.left), compile_expression(node.right))
        case ast.UnaryOp(op=ast.Not()):
            return _fold(operator.not_, compile_expression(node.operand))
        case ast.BoolOp():
            values = [compile_expression(v) for v in node.values]
            stop = isinstance(node.op, ast.Or)

            def decide(scope: dict) -> object:
                for value in values:
                    result = value(scope)
                    if bool(result) == stop:
                        break
                return result

            return Constant(decide({})) if all(isinstance(v, Constant) for v in values) else decide
        case ast.Call(func=ast.Name(id=name), keywords=[]) if name in FUNCTIONS:
            return _fold(FUNCTIONS[name], *map(compile_expression, node.args))
    raise SyntaxError(f"not allowed in a template: {ast.unparse(node)}")


Step = Callable[[dict, Output], None]


def _parse(tokens: list[tuple[str, str]], nested: bool) -> tuple[list, str]:
    """Nodes up to the tag that ends the block, and that tag."""
    nodes: list = []
    while tokens:
        kind, value = tokens.pop(0)
        word, _, rest = value.strip().partition(" ")
        if kind == "text":
            nodes.append(("value", Constant(value)))
        elif kind == "value":
            nodes.append(("value", compile_expression(value)))
        elif word in ("end", "else"):
            if nested:
                return nodes, word
            raise SyntaxError(f"{word} without a block")
        elif word in ("for", "if", "generation"):
            body, ended_by = _parse(tokens, True)
            other = _parse(tokens, True)[0] if ended_by == "else" else []
            nodes.append((word, rest, body, other))
        else:
            raise SyntaxError(f"unknown tag: {value.strip()}")
    if nested:
        raise SyntaxError("a block has no end")
    return nodes, ""


def _block(nodes: list) -> Step:
    """One closure for a list of nodes; neighbouring constants become one text."""
    steps: list = []
    for node in nodes:
        if node[0] == "if" and isinstance(test := compile_expression(node[1]), Constant):
            steps.append(_block(node[2] if test.value else node[3]))
        elif node[0] == "value" and isinstance(node[1], Constant) and steps and isinstance(steps[-1], Constant):
            steps[-1] = Constant(steps[-1].value + str(node[1].value))
        elif node[0] == "value" and isinstance(node[1], Constant):
            steps.append(Constant(str(node[1].value)))
        else:
            steps.append(_closure(node))
    run = [(lambda scope, out, text=s.value: out.add(text)) if isinstance(s, Constant) else s for s in steps]

    def block(scope: dict, out: Output) -> None:
        for step in run:
            step(scope, out)

    return run[0] if len(run) == 1 else block


def _closure(node: tuple) -> Step:
    if node[0] == "value":
        return lambda scope, out: out.add(str(node[1](scope)))
    body = _block(node[2])
    if node[0] == "generation":

        def generation(scope: dict, out: Output) -> None:
            start = out.length
            body(scope, out)
            out.spans.append((start, out.length))

        return generation
    if node[0] == "if":
        test, other = compile_expression(node[1]), _block(node[3])
        return lambda scope, out: (body if test(scope) else other)(scope, out)
    name, _, source = node[1].partition(" in ")
    items = compile_expression(source)

    def loop(scope: dict, out: Output) -> None:
        values = items(scope)
        for i, value in enumerate(values):
            body(scope | {name.strip(): value, "loop": {"index": i, "first": i == 0, "last": i == len(values) - 1}}, out)

    return loop


@functools.lru_cache(maxsize=100)
def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from values to the rendered text and its generation spans."""
    tokens, at = [], 0
    for tag in TAG.finditer(source):
        tokens += [("text", source[at : tag.start()])] if at < tag.start() else []
        tokens.append(("value", tag[1]) if tag[1] is not None else ("tag", tag[2]))
        at = tag.end()
    tokens += [("text", source[at:])] if at < len(source) else []
    run = _block(_parse(tokens, False)[0])

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(values, out)
        return "".join(out.parts), out.spans

    return render


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Each conversation as one text: conv_id, formatted, loss_spans.

    ``conversations`` has a row for each turn: conv_id, turn, role, text. Turns are put in
    order; equal turn numbers are ordered by role and text, nulls first, and all are kept.
    Null roles and texts count as empty; rows with a null conv_id make up one conversation.
    loss_spans has the start and end, in characters of ``formatted``, of what stands under
    generation markers. Other columns are left out. A conversation is one value of the
    result, so its turns meet in one row.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)
        for batch in batches:
            results = [run({"messages": messages}) for messages in batch.column(1).to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in spans] for _, spans in results]
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({"conv_id": batch.column(0), "formatted": [text for text, _ in results], "loss_spans": pa.array(spans, span)})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages"))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(render, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and learned text read back from texts of CHAT_TEMPLATE: conv_id, turns, loss_text, formatted_chars."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": from_one_line(role), "text": unescape(text)} for role, text in TURN.findall(t)] for t in texts]
            spans = batch.column("loss_spans").to_pylist()
            learned = ["".join(unescape(t[s["start"] : s["end"]]) for s in own) for t, own in zip(texts, spans)]
            turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            columns = [batch.column("conv_id"), pa.array(turns, turn), pa.array(learned, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "loss_text", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {kind}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give digests of all turns and of the learned text."""

    def line(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    return read_conversations(format_conversations(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
