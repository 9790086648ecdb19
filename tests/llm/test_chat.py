"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm import plain
from tests.llm.corpus import to_multiset
from tests.support import get_executed_plan
from tremorlake.llm.chat import (
    ChatTemplate,
    audit_examples,
    build_prefix_examples,
    extract_trainable_text,
)
from tremorlake.llm.reports import formatting_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ANGLE_BRACKET_TEMPLATE = ChatTemplate(
    begin="<|begin|>",
    marks={"user": ("<|user|>", "<|end|>"), "bot": ("<|bot|>", "<|end|>")},
    other_marks=("<|role|>", "<|says|>", "<|end|>"),
    target_role="bot",
)


def table(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).coalesce(3)
    return turns.select(
        "*", *[lit(1).alias(name) for name in ("part", "turns", "pieces", "a.b")]
    )


def make_adversarial_rows(template: ChatTemplate) -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        *template.control_strings,
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "$1",
        "\n",
        "é😀",
        "\x00",
    ]
    fragments += [
        control[0] + "\\" + control[1:] for control in template.control_strings
    ]

    def random_text() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randint(0, 6)))
        )

    def random_role() -> str | None:
        return rng.choice(
            [*template.marks, template.target_role, "tool", random_text()]
        )

    turn_numbers = rng.choices([None, *range(9)], k=500)
    rows = [
        (rng.randrange(-3, 60), turn, random_role(), random_text())
        for turn in turn_numbers
    ]
    long_reply = (70, 0, template.target_role, "é" * 10**6)
    return [*rows, *rows[:20], (None, 0, "user", "lost"), long_reply]


def test_builds_one_example_per_reply_with_preceding_turns(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    rows = [
        (1, n, *turn) for n, turn in enumerate(zip(roles, "s u 😀</s> v b w".split()))
    ]
    examples = (
        build_prefix_examples(table(spark, rows[::-1])).orderBy("n_turns").collect()
    )
    first_text = "<s>[SYS]s[/SYS][INST]u[/INST][REPLY]😀<\\/s></s>"
    assert [row.text for row in examples] == [
        first_text,
        first_text + "[INST]v[/INST][REPLY]b</s>",
    ]
    assert [row.text[row.loss_start : row.loss_end] for row in examples] == [
        "😀<\\/s>",
        "b",
    ]
    assert [(row.n_turns, row.is_last) for row in examples] == [(3, False), (5, True)]


@pytest.mark.parametrize("template", [ChatTemplate(), ANGLE_BRACKET_TEMPLATE])
def test_examples_round_trip_to_conversation_prefixes(spark, template):
    rows = make_adversarial_rows(template)
    examples = build_prefix_examples(table(spark, rows), template, replies_per_part=2)
    parsed_df = examples.select(
        "conv_id", template.parse(col("text")), extract_trainable_text(template)
    )
    expected = [
        (conv_id, turns[:depth], text)
        for conv_id, turns in plain.group_turns_by_conversation(rows).items()
        for depth, (role, text) in enumerate(turns, 1)
        if role == template.target_role
    ]
    actual = [
        (conv_id, list(map(tuple, turns)), reply)
        for conv_id, turns, reply in parsed_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_escaped_text_contains_no_control_strings(spark):
    template = ChatTemplate()
    escaped_df = (
        table(spark, make_adversarial_rows(template))
        .select(template.escape(col("text")))
        .dropna()
    )
    assert not [
        t
        for (t,) in escaped_df.collect()
        if any(c in t for c in template.control_strings)
    ]


@pytest.mark.parametrize("replies_per_part", [1, 128])
def test_audit_covers_all_turns_and_counts_each_reply_once(spark, replies_per_part):
    rows = make_adversarial_rows(ChatTemplate())
    examples = build_prefix_examples(
        table(spark, rows), ChatTemplate(), True, replies_per_part
    )
    report = audit_examples(examples).collect()
    assert to_multiset(row[:5] for row in report) == to_multiset(
        plain.build_chat_report(plain.group_turns_by_conversation(rows))
    )
    n_chars = sum(len(example.text) for example in examples.collect())
    assert sum(row.formatted_chars for row in report) == n_chars


def test_long_conversation_spreads_across_partitions_with_one_shuffle(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(1, n, ["user", "assistant"][n % 2], str(n)) for n in range(400)]
    examples = build_prefix_examples(table(spark, rows), replies_per_part=10)
    assert get_executed_plan(examples).count("Exchange hashpartitioning") == 1
    partition_sizes = [
        n for _, n in examples.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 and max(partition_sizes) <= 70


def test_empty_input_yields_no_examples(spark):
    assert formatting_report(table(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "options",
    [
        {"begin": "[IN"},
        {"begin": "<a[b>"},
        {"begin": "<"},
        {"begin": "<\\s>"},
        {"target_role": "bot"},
        {"other_marks": ("[INST]", "[TEXT]", "[/ROLE]")},
    ],
)
def test_rejects_unparseable_template(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)
