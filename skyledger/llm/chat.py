"""Render conversations as training text with a loss mask, and parse them back for validation."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import SLICE_ROWS, slice_texts
from skyledger.llm.templates import compile_template
from skyledger.operators.ranking import with_range_buckets
from skyledger.sources.scratch import materialize

TURNS_PER_PART = 256

# The default chat template and its control tokens.
CONTROL_TOKENS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/ROLE]")
INSTRUCTION_TEMPLATE = """
{%- set bos = '<s>' %}{% set eos = '</s>' -%}
{{ bos }}
{%- for message in messages -%}
    {%- if message.role == 'user' -%}
        [INST] {{ escape(message.text) }} [/INST]
    {%- elif message.role == 'assistant' -%}
        {% generation %}{{ escape(message.text) }}{% endgeneration %}{{ eos }}
    {%- else -%}
        [ROLE]{{ escape(message.role) }}[TEXT]{{ escape(message.text) }}[/ROLE]
    {%- endif -%}
{%- endfor -%}
"""

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RENDERED_TYPE = pa.struct(
    [("text", pa.string()), ("loss_spans", pa.list_(_SPAN_TYPE))]
)
_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string,"
    " loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)
_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_TOKENS))})")
_PARTS_PER_BATCH = 128


def make_escaper(control_tokens: Sequence[str]) -> Callable[[str], str]:
    """Return a function that escapes backslashes and control tokens.

    It doubles backslashes and inserts one after the first character of each control token. The
    result contains no control tokens, and ``unescape`` restores the original text.
    """
    if any(len(token) < 2 or "\\" in token for token in control_tokens):
        raise ValueError(
            "a control string needs two characters and may hold no backslash"
        )
    prefix_patterns = [
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in control_tokens
    ]
    pattern = re.compile("|".join([r"\\", *prefix_patterns]))
    return lambda text: pattern.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by a function from ``make_escaper``."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: str = INSTRUCTION_TEMPLATE,
    control_tokens: Sequence[str] = CONTROL_TOKENS,
    constants: Mapping[str, Any] | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows with a chat template (see ``templates``).

    Returns ``conv_id``, ``part`` (zero-based), ``n_parts``, ``text`` and ``loss_spans``, the
    code-point ranges covered by generation blocks. Each conversation is split into parts of at most
    ``turns_per_part`` turns, regardless of turn numbering, so a very long one renders in parallel.
    Concatenating its parts in order gives the full text. Templates may call ``escape``, ``trim``,
    ``lower``, ``upper`` and ``length``.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and then text. Duplicate
    rows are kept as separate turns. Null roles and texts become empty strings, and all rows with a
    null ``conv_id`` form one conversation.
    """
    functions = {
        "trim": str.strip,
        "lower": str.lower,
        "upper": str.upper,
        "length": len,
    }
    functions["escape"] = make_escaper(control_tokens)
    compiled = compile_template(template, constants or {}, functions)

    @F.arrow_udf("text string, loss_spans array<struct<start: bigint, end: bigint>>")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                outputs = []
                for part in batch[start : start + _PARTS_PER_BATCH].to_pylist():
                    messages = [
                        (turn["role"], turn["text"]) for turn in part["messages"]
                    ]
                    outputs.append(
                        compiled.render(messages, part["first_index"], part["n_turns"])
                    )
                yield pa.array(
                    [("".join(output.pieces), output.spans) for output in outputs],
                    _RENDERED_TYPE,
                )

    rendered = render(F.struct("messages", "first_index", "n_turns"))
    parts = _split_into_parts(turns, turns_per_part).withColumn("page", rendered)
    return parts.select("key.conv_id", "part", "n_parts", "page.*")


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each part's sorted ``messages`` and its position in the conversation.

    Turns are bucketed by turn number so that texts are shuffled only once. Buckets that are
    oversized because of duplicate or null turn numbers are split further into chunks.
    """
    keyed = turns.selectExpr(
        f"struct(conv_id, turn div {turns_per_part} AS stretch, 0L AS piece) AS key",
        "struct(turn IS NULL AS unnumbered, turn,"
        " coalesce(role, '') AS role, coalesce(text, '') AS text) AS message",
    )
    skewed_keys = materialize(
        keyed.groupBy("key").count().filter(f"count > {turns_per_part}")
    )
    chunked = _assign_chunks(
        keyed.join(skewed_keys, "key", "left_semi"), turns_per_part
    )
    keyed = keyed.join(skewed_keys, "key", "left_anti").unionByName(chunked)

    conv_window = Window.partitionBy("key.conv_id")
    running_window = conv_window.orderBy(F.asc_nulls_last("key.stretch"), "key.piece")
    part_sizes = keyed.groupBy("key").count()
    part_positions = part_sizes.select(
        "key",
        (F.row_number().over(running_window) - 1).alias("part"),
        F.count("*").over(conv_window).alias("n_parts"),
        (F.sum("count").over(running_window) - F.col("count")).alias("first_index"),
        F.sum("count").over(conv_window).alias("n_turns"),
    )
    messages = F.sort_array(F.collect_list("message")).alias("messages")
    return keyed.groupBy("key").agg(messages).join(part_positions, "key")


def _assign_chunks(keyed: DataFrame, chunk_size: int) -> DataFrame:
    """Split each key's turns into chunks of at most ``chunk_size``, with increasing ``piece`` ids.

    Turns are range-bucketed and sorted in parallel. Duplicate turns are collapsed into batches, so
    they are also distributed across buckets.
    """
    turn_batches = keyed.groupBy("key", "message").agg(F.count("*").alias("n"))
    turn_batches = turn_batches.withColumn(
        "n_before", F.expr(f"explode(sequence(0L, n - 1, {chunk_size}L))")
    )
    row_index = (
        F.row_number().over(Window.partitionBy("band", "key").orderBy("message")) - 1
    )
    chunk_id = F.expr(f"shiftleft(bigint(band), 32) + nth div {chunk_size}")
    return (
        with_range_buckets(turn_batches, "key", "message", "n_before")
        .withColumn(
            "copy", F.expr(f"explode(sequence(1L, least(n - n_before, {chunk_size}L)))")
        )
        .withColumn("nth", row_index)
        .select(F.col("key").withField("piece", chunk_id).alias("key"), "message")
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse text rendered with the default template into ``(role, text)`` turns."""
    segments = _CONTROL_TOKEN_PATTERN.split(formatted)
    role = ""
    for content, token in zip(segments[::2], segments[1::2]):
        if token == "[/INST]":
            yield "user", unescape(content[1:-1])
        elif token == "</s>":
            yield "assistant", unescape(content)
        elif token == "[TEXT]":
            role = unescape(content)
        elif token == "[/ROLE]":
            yield role, unescape(content)


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Parse and checksum conversations in the default format, for comparison with the source.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns``. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so the
    parts of a long conversation stream through one task, which never holds them all in memory.
    """
    multipart = parts.filter("n_parts > 1").repartition("conv_id")
    sorted_parts = parts.filter("n_parts = 1").union(
        multipart.sortWithinPartitions("conv_id", "part")
    )
    return sorted_parts.select("conv_id", "text", "loss_spans").mapInArrow(
        _digest_batches, _DIGESTS_SCHEMA
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    )
    parts = (part for batch_slice in slices for part in batch_slice.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, SLICE_ROWS)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
