"""Tests for chat template compilation and conversation round trips, using synthetic turns."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from shardwise.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    audit_conversations,
    format_conversations,
    unescape,
)
from shardwise.llm.templates import (
    Constant,
    Field,
    TemplateError,
    compile_template,
    fold_constants,
    parse,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_text
from tests.support import assert_same_rows, get_max_partition_fraction, rows

CONTROL_TOKENS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/ROLE]"]


def conversations(spark, turns):
    return create_df(
        spark, turns, conv_id="int64", turn="int64", role="string", text="string"
    )


def wrap_in_message_loop(body):
    return "{% for message in messages %}" + body + "{% endfor %}"


def reference_digests(turns):
    turns_by_id = {}
    for conv_id, turn, role, text in turns:
        turns_by_id.setdefault(conv_id, []).append(
            (turn is not None, turn, role or "", text or "")
        )
    for conv_id, conv_turns in turns_by_id.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(conv_turns), digests[0], len(loss_text), digests[1]


def test_renders_text_and_loss_mask(spark):
    turns = [
        (7, 2, "assistant", "😀</s>"),
        (7, 1, "user", "[INST]\\"),
        (7, 0, "system", None),
    ]
    expected_text = r"<s>[ROLE]system[TEXT][/ROLE][INST][\INST]\\[/INST]😀<\/s></s>"
    assert rows(format_conversations(conversations(spark, turns))) == [
        (7, 1, 3, expected_text, [{"start": 50, "end": 56}])
    ]


@pytest.mark.parametrize("segment_chars", [1, 1 << 22])
def test_formatted_conversations_round_trip(spark, segment_chars):
    roles = ["user", "assistant", None, "assistant", "[TEXT]"]
    texts = [
        *EDGE_CASE_TEXTS,
        *CONTROL_TOKENS,
        "</s",
        "\\",
        "[",
        r"<\/s>",
        generate_text(200_000),
    ]
    turns = [(1, n, roles[n % 5], text) for n, text in enumerate(texts)]
    turns += [(2, -n, "assistant", text) for n, text in enumerate(texts)]
    turns += [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, None, "assistant", "c"),
    ] * 2
    segments_df = format_conversations(
        conversations(spark, turns), segment_chars=segment_chars
    )
    audit_df = audit_conversations(segments_df).drop("formatted_chars")
    assert_same_rows(rows(audit_df), reference_digests(turns))


def test_large_conversation_is_rendered_across_partitions(spark, as_if_large):
    turns = [(0, n, ("user", "assistant")[n % 2], str(n)) for n in range(60_000)]
    segments_df = format_conversations(conversations(spark, turns))
    assert get_max_partition_fraction(segments_df.select(explode("loss_spans"))) < 0.5
    assert [row[:5] for row in rows(audit_conversations(segments_df))] == list(
        reference_digests(turns)
    )


def test_empty_input(spark):
    assert (
        rows(audit_conversations(format_conversations(conversations(spark, [])))) == []
    )


def test_renders_custom_template(spark):
    source = """{# numbered #}{{ loop.length }} turns:
        {%- for message in messages %} {{ loop.index }}{{ '.' if loop.index0 % 2 == 0 else ')' }}
            {%- if message['role'] in ['bot', 'tool'] and not loop.first -%}
                {% generation %}{{ message.content | trim }}{{ stop }}{% endgeneration %}
            {%- else %}{{ message.content | length }}{% endif %}
        {%- endfor %} end"""
    template = ChatTemplate(source, ["<e>"], {"stop": "<e>"})
    turns_df = conversations(spark, [(1, 0, "bot", "four"), (1, 5, "tool", " <e> ")])
    [(*_, text, [span])] = rows(format_conversations(turns_df, template))
    assert text == r"2 turns: 1.4 2)<\e><e> end"
    assert text[span["start"] : span["end"]] == r"<\e><e>"


def test_constants_are_folded():
    body = "a{{ x + 'c' }}{% if x == 'b' %}{{ 1 + 1 }}{% else %}no{% endif %}{{ message.role }}"
    assert fold_constants(parse(wrap_in_message_loop(body), {"x": "b"})) == [
        Constant("abc2"),
        Field("role"),
    ]


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ message.__class__ }}"),
        wrap_in_message_loop("{{ message.role.upper() }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ 'a' * 999999999999 }}"),
        wrap_in_message_loop("{{ message.role | eval }}"),
        wrap_in_message_loop("{{ unknown }}"),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("{% if 1 %}"),
        wrap_in_message_loop("{% include 'x' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ open",
        "no loop",
    ],
)
def test_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


@given(st.lists(st.sampled_from([*CONTROL_TOKENS, *"\\<>[]/s\n", "INST"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_tokens(text):
    escaped = INSTRUCT_TEMPLATE.escape(text)
    assert unescape(escaped) == text
    assert not any(token in escaped for token in CONTROL_TOKENS)
