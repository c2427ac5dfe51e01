"""Tests for chat example formatting and round-tripping. All conversations are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import spark_partition_id

from ratingyard.llm.chat_format import (
    audit_conversations,
    audit_examples,
    expand_examples,
)
from ratingyard.llm.tables import SCHEMAS
from tests.build import create_df, collect_rows
from tests.compare import assert_same_rows
from tests.llm.build import uses_python_udf, add_conflicting_columns


def test_expands_each_reply_into_example_with_context(spark):
    messages = [
        ("system", "Be"),
        ("user", "</s>"),
        ("assistant", "😀"),
        ("assistant", "b"),
        ("tool", "t"),
    ]
    turns = create_df(
        spark,
        SCHEMAS["conversations"],
        [(1, n, *turn) for n, turn in enumerate(messages)],
    )
    first_example = "<s>[SYS] Be [/SYS][INST] <\\/s> [/INST][REPLY] 😀 </s>"
    examples = sorted(collect_rows(expand_examples(turns)))
    assert [
        (text, text[start:end], *flags) for _, _, text, start, end, *flags in examples
    ] == [
        (first_example, "😀", True, False),
        (f"{first_example}[REPLY] b </s>", "b", True, False),
        (f"{first_example}[REPLY] b </s>[ROLE] tool [TEXT] t [/ROLE]", "", False, True),
    ]


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(4)
    fragments = [
        "<s>",
        "</s>",
        "[INST] ",
        " [/INST]",
        "[REPLY] ",
        " [TEXT] ",
        "[ROLE] ",
        "[\\INST]",
    ]
    fragments += ["<", "[", "\\", "/", "s>", "INST]", " ", "\n", "😀", "$1"]
    roles = ["user", "assistant", "assistant", "system", None, "", "x [TEXT] y"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(8)))] * 9]
            ),
        )
        for _ in range(250)
    ]
    rows += rows[:20] + [
        (50, 0, "assistant", "long " * 200_000),
        (51, 0, "user", "unanswered"),
    ]
    rows += [(52, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(150)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_turns = [
            (n is None, n or 0, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        ]
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )

    turns = add_conflicting_columns(
        create_df(spark, SCHEMAS["conversations"], rows), "turns", "n_turns", "lane"
    )
    audit = audit_examples(expand_examples(turns))
    assert_same_rows(
        collect_rows(audit.drop("formatted_chars", "n_examples")), expected
    )
    salted_audit = audit_conversations(turns, lane_bytes=200)
    assert_same_rows(collect_rows(salted_audit), collect_rows(audit))
    assert not uses_python_udf(audit) and not uses_python_udf(salted_audit)
    assert audit_examples(expand_examples(turns.limit(0))).count() == 0
    assert audit_conversations(turns.limit(0)).count() == 0


def test_only_long_conversations_span_multiple_partitions(spark):
    rows = [
        (conv_id, n, ["user", "assistant"][n % 2], f"turn {n}")
        for conv_id, n_turns in [(1, 400), (2, 20)]
        for n in range(n_turns)
    ]
    examples = expand_examples(
        create_df(spark, SCHEMAS["conversations"], rows), lane_bytes=50_000
    )
    assignments = collect_rows(
        examples.select("conv_id", "n_turns", spark_partition_id())
    )
    assert sorted(n for conv_id, n, _ in assignments if conv_id == 1) == list(
        range(2, 401, 2)
    )
    long_partitions, short_partitions = (
        {partition for conv_id, _, partition in assignments if conv_id == target_id}
        for target_id in (1, 2)
    )
    assert len(long_partitions) > 4 and len(short_partitions) == 1
