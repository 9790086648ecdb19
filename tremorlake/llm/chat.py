"""Build training examples from conversations: one per reply, with all earlier turns as context.

The loss mask covers only that reply, so each reply is trained on once even though later examples
repeat it. Turns are shuffled, escaped and rendered once. The examples, whose total size is
quadratic in conversation length, are sliced from the rendered turns and never shuffled.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    inline,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tremorlake.functions.evaluation import evaluate_once
from tremorlake.llm.conversations import clean_turns
from tremorlake.llm.tasks import broadcast_if_small
from tremorlake.sources.scratch import materialize_with_count

REPLIES_PER_PART = 128

_ESCAPE_CHAR = "\\"
# Opening and closing turn delimiters for the standard roles.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters by role. Roles missing from `marks` are written by name using `other_marks`.

    Text is escaped by doubling backslashes and inserting one after the first character of every
    control string. This is lossless and prevents text from closing its turn or injecting another.
    """

    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_DELIMITERS.copy)
    other_marks: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    target_role: str = "assistant"

    def __post_init__(self):
        if self.target_role not in self.marks:
            raise ValueError(f"the role {self.target_role!r} needs marks of its own")
        open_tags = [
            self.other_marks[0],
            *(open_tag for open_tag, _ in self.marks.values()),
        ]
        if len(set(open_tags)) < len(open_tags):
            raise ValueError("each role needs an opening mark of its own")
        controls = self.control_strings
        first_chars = {control[:1] for control in controls}
        for control in controls:
            is_prefix = sum(other.startswith(control) for other in controls) > 1
            if (
                len(control) < 2
                or _ESCAPE_CHAR in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} could be mistaken for a part of other marks or text"
                )

    @property
    def control_strings(self) -> list[str]:
        return sorted({self.begin, *self.other_marks}.union(*self.marks.values()))

    def escape(self, text: Column) -> Column:
        replacements = [
            (old, old[0] + _ESCAPE_CHAR + old[1:])
            for old in [_ESCAPE_CHAR, *self.control_strings]
        ]
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turn: Column) -> Column:
        """Render a struct of `role` and `text` as an escaped, delimited string."""
        role, (role_prefix, role_suffix, close_tag) = turn["role"], map(
            lit, self.other_marks
        )
        open_tag = concat(role_prefix, self.escape(role), role_suffix)
        for role_name, (role_open_tag, role_close_tag) in self.marks.items():
            open_tag = when(role == role_name, role_open_tag).otherwise(open_tag)
            close_tag = when(role == role_name, role_close_tag).otherwise(close_tag)
        return concat(open_tag, self.escape(turn["text"]), close_tag)

    def parse(self, example: Column) -> Column:
        """Parse a rendered example into an array of `role` and `text` structs."""
        role_prefix, role_suffix, fallback_close_tag = self.other_marks
        close_tags = sorted(
            {fallback_close_tag, *(tag for _, tag in self.marks.values())}
        )

        def strip_prefix(text: Column, prefix: str) -> Column:
            return substr(text, lit(len(prefix) + 1))

        def build_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(segment: Column) -> Column:
            role_and_text = split(
                strip_prefix(segment, role_prefix), re.escape(role_suffix)
            )
            result = build_turn(self.unescape(role_and_text[0]), role_and_text[1])
            for role_name, (open_tag, _) in self.marks.items():
                role_turn = build_turn(lit(role_name), strip_prefix(segment, open_tag))
                result = when(segment.startswith(open_tag), role_turn).otherwise(result)
            return result

        segments = split(
            strip_prefix(example, self.begin), "|".join(map(re.escape, close_tags))
        )
        return transform(array_remove(segments, ""), parse_turn)


def _replicate_turns_by_part(
    turns: DataFrame, target_role: str, replies_per_part: int
) -> DataFrame:
    """Add `part` and `n_parts`, replicating the turns of long conversations once per part."""
    grouped_replies = turns.filter(col("role") == target_role).groupBy("conv_id")
    n_parts = ceil(count("*") / replies_per_part).alias("n_parts")
    long_convs_df = broadcast_if_small(
        *materialize_with_count(grouped_replies.agg(n_parts).filter("n_parts > 1"))
    )
    joined_df = turns.join(long_convs_df, "conv_id", "left").fillna(1, ["n_parts"])
    return joined_df.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))


def build_prefix_examples(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    replies_per_part: int = REPLIES_PER_PART,
) -> DataFrame:
    """Build one example per reply: `conv_id`, `n_turns`, `text`, `loss_start`, `loss_end`, `is_last`.

    `text` contains the conversation's first `n_turns` turns. The loss mask is the half-open
    character range of the final turn, excluding delimiters. `is_last` flags each conversation's
    longest example. With `keep_unanswered`, turns after the last reply get an example with an empty
    mask, so the output includes every turn.

    Conversations with more than `replies_per_part` replies are split across tasks, identified by
    `part` and `n_parts`. Each example is a single string, so a task needs a few times the size of
    the longest conversation in memory.

    Turns are ordered by `turn` (nulls first), then by role and text; duplicate rows are kept. See
    `clean_turns` for other null handling. An empty reply produces an example with an empty mask.
    """
    turns_df = _replicate_turns_by_part(
        clean_turns(conversations), template.target_role, replies_per_part
    )
    grouped_df = turns_df.groupBy("conv_id", "part", "n_parts").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )

    def get_example_end(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == template.target_role
        ends_example = is_reply | (lit(keep_unanswered) & (index == size("turns") - 1))
        return when(
            ends_example,
            struct((index + 1).alias("n_turns"), is_reply.alias("is_reply")),
        )

    rendered_df = grouped_df.select(
        "conv_id",
        "part",
        "n_parts",
        evaluate_once(
            transform("turns", template.render).alias("pieces"),
            array_compact(transform("turns", get_example_end)).alias("endings"),
        ),
    )
    part_endings = F.filter(
        "endings", lambda _, index: index % col("n_parts") == col("part")
    )
    max_turns = element_at("endings", -1)["n_turns"]
    text = concat(lit(template.begin), array_join(F.slice("pieces", 1, "n_turns"), ""))
    examples_df = rendered_df.select("*", inline(part_endings)).withColumn("text", text)

    open_tag, close_tag = template.marks[template.target_role]
    suffix_length = length(element_at("pieces", col("n_turns"))) - len(open_tag)

    def offset_from_end(n_characters: Column | int) -> Column:
        trailing_chars = when(col("is_reply"), n_characters).otherwise(0)
        return (col("n_characters") - trailing_chars).cast("bigint")

    return examples_df.withColumn("n_characters", length("text")).select(
        "conv_id",
        col("n_turns").cast("bigint"),
        "text",
        offset_from_end(suffix_length).alias("loss_start"),
        offset_from_end(len(close_tag)).alias("loss_end"),
        (col("n_turns") == max_turns).alias("is_last"),
        "part",
        "n_parts",
    )


def extract_trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    mask_length = col("loss_end") - col("loss_start")
    return template.unescape(substr("text", col("loss_start") + 1, mask_length))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse examples into one row of checksums per conversation, to reconcile with the source.

    `n_turns` and `turns_sha256` (over role and text, each followed by a newline) come from the
    longest example. `loss_chars` and `loss_sha256` cover the trainable text of all examples in
    order, and `formatted_chars` is the total length of the examples.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def hash_replies(replies: Column) -> Column:
        return sha2(array_join(sort_array(replies)["reply"], ""), 256)

    lines = when(col("is_last"), transform(template.parse(col("text")), serialize_turn))
    parsed_df = examples.select(
        "*",
        evaluate_once(
            lines.alias("lines"), extract_trainable_text(template).alias("reply")
        ),
    )
    part_stats_df = parsed_df.groupBy("conv_id", "part", "n_parts").agg(
        F.max(array_size("lines")).cast("bigint").alias("n_turns"),
        F.max(sha2(array_join("lines", ""), 256)).alias("turns_sha256"),
        F.sum(length("reply")).alias("loss_chars"),
        F.sum(length("text")).alias("formatted_chars"),
        collect_list(struct("n_turns", "reply")).alias("replies"),
    )
    # Only multi-part conversations carry their replies into the next shuffle.
    is_single_part = col("n_parts") == 1
    part_stats_df = part_stats_df.withColumns(
        {
            "loss_sha256": when(is_single_part, hash_replies(col("replies"))),
            "replies": when(~is_single_part, col("replies")),
        }
    )
    multi_part_hash = hash_replies(flatten(collect_list("replies")))
    return part_stats_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        coalesce(F.max("loss_sha256"), multi_part_hash).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
