"""Tests for chat formatting. All chat turns and malicious templates are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import chat
from skyledger.llm.templates import TemplateError, compile_template, fold, parse
from tests.llm.corpora import sort_rows, collect_rows, table

MESSAGE_LOOP_TEMPLATE = "{%% for message in messages %%}%s{%% endfor %%}"
TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]\\"),
    (1, 0, "user", " héllo 😀 "),
    (2, None, "assistant", "unnumbered"),
    (2, 0, "system", None),
    (2, 1, "user", "tie b"),
    (2, 1, "user", "tie a"),
    (2, 1, "user", "tie a"),
    (2, 2, None, "no role"),
    (2, 3, "[TEXT]tool", ""),
    (3, 0, "assistant", "long " * 200_000),
    (None, 0, "user", "no conversation"),
    *[
        (4, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(-5, 40)
    ],
]


def make_turns_df(spark, rows):
    int_type, string_type = pa.int64(), pa.string()
    return table(
        spark, rows, conv_id=int_type, turn=int_type, role=string_type, text=string_type
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formatted_conversations_round_trip(spark):
    expected = []
    for conv_id in {row[0] for row in TURNS}:
        turns = sorted(
            (t is None, t, r or "", x or "") for c, t, r, x in TURNS if c == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(full_text),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    parts_df = chat.format_conversations(make_turns_df(spark, TURNS), turns_per_part=4)
    assert collect_rows(
        chat.digest_conversations(parts_df).drop("formatted_chars")
    ) == sort_rows(expected)


def test_parts_concatenate_to_full_conversation(spark):
    turn_template = (
        "{{ loop.index }}{% generation %}{{ upper(message.role) }}{% endgeneration %}"
    )
    template = (
        "{{ title }}/{{ n_turns }}:"
        + MESSAGE_LOOP_TEMPLATE % (turn_template + "{{ '' if loop.last else ',' }}")
        + "."
    )
    turns_df = make_turns_df(spark, [(7, 10 * n, "ab"[n % 2], "") for n in range(5)])
    parts = chat.format_conversations(
        turns_df, template, constants={"title": "T"}, turns_per_part=20
    )
    parts = parts.orderBy("part").collect()
    assert [part.text for part in parts] == ["T/5:0A,1B,", "2A,3B,", "4A."]
    assert (
        "".join(
            part.text[start:end] for part in parts for start, end in part.loss_spans
        )
        == "ABABA"
    )


def test_part_size_is_bounded_for_tied_duplicate_and_unnumbered_turns(spark):
    turns = [
        (0, "first"),
        *[(1, f"tied {n:02}") for n in range(30)],
        *[(2, "same")] * 41,
    ]
    turns += [(9, "later"), *[(None, f"unnumbered {n:02}") for n in range(25)]]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (5, None)
        for turn, text in turns[::-1]
    ]
    template = (
        "<" + MESSAGE_LOOP_TEMPLATE % "{{ loop.index }}={{ message.text }};" + ">"
    )
    parts = chat.format_conversations(
        make_turns_df(spark, rows), template, turns_per_part=4
    )
    parts = parts.orderBy("part").collect()
    assert max(part.text.count(";") for part in parts) == 4
    full_text = "".join(f"{n}={text};" for n, (_, text) in enumerate(turns))
    for conv_id in (5, None):
        assert (
            "".join(part.text for part in parts if part.conv_id == conv_id)
            == f"<{full_text}>"
        )


def test_handles_empty_input(spark):
    assert chat.digest_conversations(
        chat.format_conversations(make_turns_df(spark, []))
    ).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*chat.CONTROL_TOKENS, *"\\<[/s>]\n", "INST", "aaa"])).map(
        "".join
    )
)
def test_escaping_leaves_no_control_tokens_and_is_reversible(text):
    control_tokens = [*chat.CONTROL_TOKENS, "aa"]
    escaped = chat.make_escaper(control_tokens)(text)
    assert not any(token in escaped for token in control_tokens)
    assert chat.unescape(escaped) == text


def test_constants_and_dead_branches_fold_to_single_literal():
    source = "a {#- note #}{% set n = size + 1 %}{% if n % 2 %}odd{% elif n in (2, 4) %}{{ n }}"
    source += "{% else %}{{ n_turns }}{% endif -%}  {{ '' or not n_turns and 'x' if 0 else 'z' }}"
    (statement,) = fold(parse(source, {"size": 3}, {})).children
    assert statement.children[0].value == "a4z"


def test_long_conditions_compile_and_dead_branches_are_not_evaluated():
    role_condition = " or ".join(f"message.role == 'r{n}'" for n in range(100))
    source = MESSAGE_LOOP_TEMPLATE % (
        "{{ (%s) and 'yes' or 'no' }}{{ step and 7 %% step }}" % role_condition
    )
    rendered = compile_template(source, {"step": 0}, {}).render(
        [("r99", ""), ("other", "")], 0, 2
    )
    assert "".join(rendered.pieces) == "yes0no0"


@pytest.mark.parametrize(
    "source",
    [
        MESSAGE_LOOP_TEMPLATE % "{{ message.text.__class__ }}",
        MESSAGE_LOOP_TEMPLATE % "{{ __import__('os') }}",
        MESSAGE_LOOP_TEMPLATE % "{{ ''.join(message.text) }}",
        MESSAGE_LOOP_TEMPLATE % "{{ [x for x in message.text] }}",
        MESSAGE_LOOP_TEMPLATE % "{{ 'a' * 999999999 }}",
        MESSAGE_LOOP_TEMPLATE % "{{ length }}",
        MESSAGE_LOOP_TEMPLATE % "{{ 1 + }}",
        MESSAGE_LOOP_TEMPLATE % "{% if loop.first %}",
        MESSAGE_LOOP_TEMPLATE % "{% include 'other' %}",
        MESSAGE_LOOP_TEMPLATE % "{{ open",
        MESSAGE_LOOP_TEMPLATE % (MESSAGE_LOOP_TEMPLATE % ""),
        MESSAGE_LOOP_TEMPLATE % "" + "{{ message.role }}",
        "no loop",
        MESSAGE_LOOP_TEMPLATE % "{{ 1 + 'a' }}",
        MESSAGE_LOOP_TEMPLATE
        % ("{% set x = message.text %}" + "{% set x = x + x %}" * 60 + "{{ x }}"),
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {}, {"length": len})
