"""Conversations as training examples, one for each assistant turn, from built-in expressions only.

An example reads ``<s>[SYS] rules [/SYS][INST] question [/INST][REPLY] answer </s>``. Any other
role is written as ``[ROLE] name [TEXT] text [/ROLE]``. Where a text or role has such a control
string, a backslash is put after its opening bracket. Look-alikes that have backslashes there
already get one more, so taking one away restores every text.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from ratingyard.llm.columns import let, sanitize_text
from ratingyard.session import get_shuffle_partitions

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    ASSISTANT: ("[REPLY] ", " </s>"),
}
OTHER_OPEN = "[ROLE] "
OTHER_MIDDLE = " [TEXT] "
OTHER_CLOSE = " [/ROLE]"
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+/?(?:s>|(?:SYS|INST|REPLY|ROLE|TEXT)\]))"
# Examples grow with the square of a conversation's turns, so tasks share them in lanes this large.
SALT_BUCKET_BYTES = 2**27
DELIMITER_BYTES = len(OTHER_OPEN + OTHER_MIDDLE + OTHER_CLOSE)


def expand_examples(turns: DataFrame, lane_bytes: int = SALT_BUCKET_BYTES) -> DataFrame:
    """One example for each assistant turn: all turns before it as context, then that reply.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. An example has ``conv_id``,
    ``n_turns``, its formatted ``text``, and the loss mask from ``loss_start`` up to ``loss_end`` in
    code points, which covers the last reply's text and nothing else. ``is_complete`` marks the
    example that holds the whole conversation. If that does not end with a reply, it is added with
    an empty mask and ``is_trainable`` false, so that no turn is lost.

    Turns are ordered by number, null last, then by role and text. A null role or text is empty,
    repeated rows are repeated turns, and rows without ``conv_id`` form one conversation. The
    complete example is a single value, so a conversation has to fit in one.
    """
    short, long = map(_build_examples, _salt_conversations(turns, lane_bytes))
    return short.union(long)


def audit_conversations(
    turns: DataFrame, lane_bytes: int = SALT_BUCKET_BYTES
) -> DataFrame:
    """``audit_examples`` of ``expand_examples``, read back in the tasks that make them.

    Only the replies of conversations with several lanes are shuffled a second time.
    """
    short, long = (
        audit_examples(_build_examples(part))
        for part in _salt_conversations(turns, lane_bytes)
    )
    return short.union(long)


def _salt_conversations(
    turns: DataFrame, lane_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """The conversations of one lane, left where they were gathered, and the others' lanes."""
    role = sanitize_text("role")
    text = sanitize_text()
    turn = struct(
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    n_replies = greatest(count_if(role == ASSISTANT), lit(1))
    n_bytes = F.sum(octet_length(text) + octet_length(role) + DELIMITER_BYTES)
    # The average example holds half of its conversation.
    n_lanes = least(ceil(n_bytes / 2 * n_replies / lane_bytes), n_replies)
    lanes = (
        turns.groupBy("conv_id")
        .agg(collect_list(turn).alias("turns"), n_lanes.alias("n_lanes"))
        .withColumn("lane", explode(sequence(lit(0), col("n_lanes") - 1)))
    )
    n_tasks = get_shuffle_partitions(turns.sparkSession)
    spread = lanes.filter("n_lanes > 1").repartition(n_tasks, "conv_id", "lane")
    return lanes.filter("n_lanes = 1"), spread


def _build_examples(lanes: DataFrame) -> DataFrame:
    """The examples of each lane. They are dealt in turn, so all lanes get short and long ones."""

    def ending(role: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("n_turns"), (role == ASSISTANT).alias("is_trainable")
        )

    endings = F.filter(
        transform("roles", ending),
        lambda end: end["is_trainable"] | (end["n_turns"] == size("roles")),
    )
    own_endings = F.filter(
        endings, lambda _, index: index % col("n_lanes") == col("lane")
    )
    examples = (
        lanes.withColumn("turns", sort_array("turns"))
        .withColumns(
            {"roles": col("turns.role"), "turns": transform("turns", _render_turn)}
        )
        .select("conv_id", "turns", inline(own_endings))
        .withColumn(
            "text", concat_ws("", lit(BOS_TOKEN), F.slice("turns", 1, col("n_turns")))
        )
    )
    opening, closing = ROLE_DELIMITERS[ASSISTANT]
    last_turn_chars = length(element_at("turns", col("n_turns")))

    def before_end(n_chars: Column | int) -> Column:
        return length("text") - when(col("is_trainable"), n_chars).otherwise(0)

    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        before_end(last_turn_chars - len(opening)).alias("loss_start"),
        before_end(len(closing)).alias("loss_end"),
        "is_trainable",
        (col("n_turns") == size("turns")).alias("is_complete"),
    )


def escape(text: Column) -> Column:
    """The text without any control string."""
    return regexp_replace(text, rf"([<\[]){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


def _render_turn(turn: Column) -> Column:
    role, text = turn["role"], escape(turn["text"])
    marked = concat(
        lit(OTHER_OPEN), escape(role), lit(OTHER_MIDDLE), text, lit(OTHER_CLOSE)
    )
    for name, (opening, closing) in ROLE_DELIMITERS.items():
        known = concat(lit(opening), text, lit(closing))
        marked = when(role == name, known).otherwise(marked)
    return marked


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn, recovered from an example's text alone."""

    def turn(role: Column, escaped: Column) -> Column:
        return struct(role.alias("role"), unescape(escaped).alias("text"))

    def read(piece: Column) -> Column:
        def between(opening: str, closing: str) -> Column:
            return substring(
                piece, len(opening) + 1, length(piece) - len(opening + closing)
            )

        halves = split(between(OTHER_OPEN, OTHER_CLOSE), re.escape(OTHER_MIDDLE))
        found = let(halves, lambda both: turn(unescape(both[0]), both[1]))
        for name, (opening, closing) in ROLE_DELIMITERS.items():
            known = turn(lit(name), between(opening, closing))
            found = when(piece.startswith(opening), known).otherwise(found)
        return found

    openings = [OTHER_OPEN, *(opening for opening, _ in ROLE_DELIMITERS.values())]
    pieces = split(formatted, f"(?={'|'.join(map(re.escape, openings))})")
    return transform(F.filter(pieces, lambda _, index: index > 0), read)


def audit_examples(examples: DataFrame) -> DataFrame:
    """What each conversation's examples say when they are read back, to compare with the source.

    ``n_turns`` and ``turns_sha256`` (of role, line feed, text and line feed for each turn) come
    from the complete example's text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text
    under all masks, in order. ``formatted_chars`` is the length of all ``n_examples`` examples.
    """
    masked = substring(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )

    def summary(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
        )
        return struct(
            size(turns).cast("bigint").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        )

    read_back = examples.select(
        "conv_id",
        when(col("is_complete"), let(parse_turns(col("text")), summary)).alias("whole"),
        struct("n_turns", unescape(masked).alias("text")).alias("target"),
        length("text").alias("n_chars"),
    )
    gathered = read_back.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        array_join(sort_array(collect_list("target"))["text"], "").alias("targets"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return gathered.select(
        "conv_id",
        "whole.*",
        length("targets").cast("bigint").alias("loss_chars"),
        sha2("targets", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
