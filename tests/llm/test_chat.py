"""Tests for chat formatting and round-trip parsing. The turns are synthetic, and some attempt template injection."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from paysieve.llm import chat
from paysieve.runtime import create_small_dataframe
from tests.comparison import values
from tests.llm.corpus import LONG_DOCUMENT_TEXT

FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "<\\s>",
    "[\\\\SEP]",
    "$1",
    "\n",
    "\U0001f4b3",
]


def make_turns_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(dict.fromkeys(["turns", "part", "segments"], F.lit("own")))


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "</s>"),
        ("assistant", "Yes."),
        ("tool", "42"),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    record = chat.format_conversations(make_turns_df(spark, rows[::-1])).first()
    expected = r"<s>[SYS]Be brief.[/SYS][INST]Hi[SEP]<\/s>[/INST][REPLY]Yes.</s>[ROLE]tool[/ROLE]42[END]"
    assert record.formatted == expected
    assert [segment.text for segment in record.segments if segment.loss] == ["Yes."]


def test_round_trips_adversarial_and_edge_case_turns(spark):
    rng = random.Random(5)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(5)))

    rows = [(7, 3, "assistant", LONG_DOCUMENT_TEXT)]
    for _ in range(900):
        role = rng.choice(
            ["user", "assistant", "assistant", "system", None, make_adversarial_text()]
        )
        conv_id = rng.choice([None, *range(90)])
        turn = rng.choice([None, *range(8)])
        rows.append((conv_id, turn, role, rng.choice([None, make_adversarial_text()])))
    rows += rows[1:40]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    result_df = chat.format_conversations(make_turns_df(spark, rows))
    parsed_df = result_df.select(
        "conv_id",
        chat.parse_turns(result_df.formatted),
        chat.extract_loss_text(result_df.segments),
    )
    for conv_id, parsed_turns, loss_text in parsed_df.collect():
        expected_turns = expected.pop(conv_id)
        assert list(map(tuple, parsed_turns)) == expected_turns
        assert loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
    assert not expected


def test_splits_long_conversation_into_parts(spark):
    result_df = chat.format_conversations(
        make_turns_df(spark, [(1, n, "user", str(n)) for n in range(25)]),
        turns_per_record=10,
    )
    parsed_df = result_df.orderBy("part").select(
        chat.parse_turns(result_df.formatted)["text"].alias("texts")
    )
    assert values(parsed_df, "texts") == [
        list(map(str, range(25)))[start : start + 10] for start in (0, 10, 20)
    ]


def test_handles_empty_input_and_plans_one_shuffle_without_python_udfs(spark, capsys):
    assert chat.format_conversations(make_turns_df(spark, [])).isEmpty()
    chat.format_conversations(make_turns_df(spark, [(1, 0, "user", "Hi")])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
