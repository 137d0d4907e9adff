import random

from pyspark.sql import functions as F

from deedmark.llm.chat import (
    CONTROL_STRINGS,
    ENTITIES,
    escape,
    build_reply_examples,
    extract_target,
    parse_turns,
    unescape,
)
from tests.llm.corpora import EDGE_CASE_TEXTS

# All conversation turns in this file are synthetic.
FRAGMENTS = [
    *CONTROL_STRINGS,
    *ENTITIES,
    *ENTITIES.values(),
    "lt;",
    "amp;",
    "INST]",
    "/s>",
    "s>",
    "😀",
    "\n",
    "$1\\",
]


def collect_examples(spark, rows, **options):
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    examples = build_reply_examples(
        turns.withColumns({"end": F.lit(0), "transcript": F.lit("extra")}), **options
    )
    target = extract_target(F.col("text"), F.col("loss_start"), F.col("loss_stop"))
    parsed = examples.withColumns(
        {"turns": parse_turns(F.col("text")), "target": target}
    )
    return parsed.orderBy("conv_id", "example_no").collect()


def test_builds_one_example_per_reply_with_full_history(spark):
    turns = [
        ("system", "S"),
        ("user", "é?"),
        ("assistant", "A"),
        ("user", "Q"),
        ("assistant", "B"),
        ("user", "bye"),
    ]
    first, second = collect_examples(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1]
    )
    assert first.text == "<s>[SYSTEM]S[/SYSTEM][INST]é?[/INST][REPLY]A</s>"
    assert second.text == first.text + "[INST]Q[/INST][REPLY]B</s>"
    assert [row.text[row.loss_start : row.loss_stop] for row in (first, second)] == [
        "A",
        "B",
    ]
    assert [(row.example_no, row.n_turns) for row in (first, second)] == [
        (0, 3),
        (1, 5),
    ]


def test_escape_covers_all_control_strings_and_is_reversible(spark):
    rng = random.Random(12)
    texts = [
        "a[0] < b && c",
        *("".join(rng.choices(FRAGMENTS, k=6)) for _ in range(3_000)),
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    escaped, restored = zip(
        *df.select(escape(df.text), unescape(escape(df.text))).collect()
    )
    assert list(restored) == texts and escaped[0] == texts[0]
    assert not any(control in text for text in escaped for control in CONTROL_STRINGS)


def test_turns_round_trip_in_short_and_long_conversations(spark):
    rng = random.Random(13)
    roles = ["user", "assistant", "assistant", "system", "tool", "[/ROLE]</s>", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=4)) for _ in range(200)),
    ]
    sizes = [*range(1, 20), 250]
    conversations = [
        [(rng.choice(roles), rng.choice(texts)) for _ in range(size)] for size in sizes
    ]
    expected = []
    for conv_id, turns in enumerate(conversations):
        normalized = [(role or "", text or "") for role, text in turns]
        example_ends = [
            n
            for n, (role, _) in enumerate(normalized, start=1)
            if role == "assistant" or n == len(normalized)
        ]
        targets = [
            normalized[n - 1][1] if normalized[n - 1][0] == "assistant" else ""
            for n in example_ends
        ]
        expected += [
            (conv_id, example_no, normalized[:n], target)
            for example_no, (n, target) in enumerate(zip(example_ends, targets))
        ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    actual = collect_examples(spark, rng.sample(rows, len(rows)), keep_unanswered=True)
    assert [
        (row.conv_id, row.example_no, [*map(tuple, row.turns)], row.target)
        for row in actual
    ] == expected


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (None, None, "assistant", "z"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    (example,) = collect_examples(spark, rows)
    assert [turn.text for turn in example.turns] == ["a", "a", "b", "z"]


def test_empty_table(spark):
    assert collect_examples(spark, [], keep_unanswered=True) == []
