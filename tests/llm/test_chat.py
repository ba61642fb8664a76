"""Tests for chat formatting and parsing. All chat turns are synthetic test data."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from chartlake.llm.chat import (
    BRACKET_TEMPLATE,
    HEADER_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_conversations,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_extra_columns


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_formats_conversation_with_expected_loss_spans(spark):
    rows = [(1, 1, "assistant", "é </s>"), (1, 0, "user", "hi")]
    [row] = format_conversations(create_turns_df(spark, rows)).collect()
    assert row.formatted == r"[ROLE]user[/ROLE]hi</s>[ROLE]assistant[/ROLE]é <\/s></s>"
    assert row.escaped_turns == 1
    assert list(map(tuple, row.loss_spans)) == [(45, 52, 45, 53)]


@pytest.mark.parametrize(
    ("text", "rendered"),
    [
        (r"a \ b <i> [x]", r"a \ b <i> [x]"),
        ("[INST] ok [/INST]", r"[\INST] ok [\/INST]"),
        (r"<\/s>", r"<\\/s>"),
        (r"</s><\\/s>", r"<\/s><\\\/s>"),
    ],
)
def test_only_conflicting_content_is_escaped(spark, text, rendered):
    [row] = format_conversations(
        create_turns_df(spark, [(1, 0, "user", text)])
    ).collect()
    assert row.formatted == f"[ROLE]user[/ROLE]{rendered}</s>"


@pytest.mark.parametrize("template", [BRACKET_TEMPLATE, HEADER_TEMPLATE])
def test_adversarial_and_edge_case_content_round_trips(spark, template):
    rng = Random(2)
    fragments = ["\\", "\\\\", "\n", "$1", "🙂", "assistant", *template.controls]
    fragments += [
        part for control in template.controls for part in (control[0], control[1:])
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    texts = [
        *EDGE_CASE_TEXTS,
        "<" + "\\" * 50_000,
        *(generate_fuzz_text() for _ in range(900)),
    ]
    rows = [
        (
            n % 40,
            n,
            rng.choice(["user", "assistant", "assistant", None, generate_fuzz_text()]),
            text,
        )
        for n, text in enumerate(texts)
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in rows:
        expected[conv_id].append((role or "", text or ""))
    df = with_extra_columns(create_turns_df(spark, rows), "part", "content", "turns")
    actual = parse_conversations(format_conversations(df, template), template).collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in actual} == expected
    for row in actual:
        turns = expected[row.conv_id]
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert sum(map(row.formatted.count, template.controls)) == 3 * len(turns)
        for span in row.loss_spans:
            span_bytes = row.formatted.encode()[span.byte_start : span.byte_end]
            assert row.formatted[span.start : span.end] == span_bytes.decode()


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, 0, None, None),
    ]
    [row] = parse_conversations(
        format_conversations(create_turns_df(spark, rows))
    ).collect()
    assert [turn.text for turn in row.turns] == ["", "a", "a", "b", "last"]
    assert (row.conv_id, row.loss_text, row.loss_spans) == (None, "", [])


def test_parts_concatenate_to_full_conversation(spark):
    df = create_turns_df(
        spark, [(1, n, ("user", "assistant")[n % 2], f"t{n}") for n in range(5000)]
    )
    parts = format_conversations(df, turns_per_part=64).orderBy("part").collect()
    assert len(parts) == 79
    [full_conversation] = format_conversations(df).collect()
    assert "".join(part.formatted for part in parts) == full_conversation.formatted


def test_loss_mask_can_include_end_of_turn_token(spark):
    df = create_turns_df(spark, [(1, 0, "assistant", "a"), (1, 1, "assistant", None)])
    assert parse_conversations(
        format_conversations(df, train_on_turn_end=True)
    ).first().loss_text == ("a</s></s>")


@pytest.mark.parametrize(
    "malformed",
    [
        "stray",
        "[ROLE]user[/ROLE]open",
        "[ROLE]user[/ROLE]a</s>trailing",
        "[ROLE]user[/ROLE]a[INST]</s>",
        "[ROLE]user</s>[/ROLE]",
    ],
)
def test_parser_rejects_malformed_input(spark, malformed):
    assert spark.range(1).select(BRACKET_TEMPLATE.parse(F.lit(malformed))).first()[
        0
    ] == [None]


@pytest.mark.parametrize(
    "markers", [("<a", "\n", "<b"), ("<a", "<a>", "<b"), ("##", "<a", "<b")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_empty_input(spark):
    assert parse_conversations(
        format_conversations(create_turns_df(spark, []))
    ).isEmpty()


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    df = create_turns_df(spark, [(1, 0, "user", "hi")])
    parse_conversations(format_conversations(df)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))
