"""Format conversations as training examples, one per assistant turn.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello?[/INST][REPLY]Hello.</s>

Each example includes all preceding turns as context, and only its final reply contributes to the
loss. The total size of a conversation's examples is quadratic in its length, so each conversation is
rendered once and its examples are sliced from that transcript after the shuffle.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedmark.llm.columns import null_to_empty

BEGIN = "<s>"
ASSISTANT = "assistant"
# Opening and closing markers by role. Any other role is written between OPEN_ROLE and CLOSE_ROLE.
MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
OPEN_ROLE = "[ROLE]"
CLOSE_ROLE = "[/ROLE]"
CLOSE_OTHER = "[/TURN]"
CLOSERS = (*(closer for _, closer in MARKERS.values()), CLOSE_OTHER)
CONTROL_STRINGS = (
    BEGIN,
    OPEN_ROLE,
    CLOSE_ROLE,
    *(opener for opener, _ in MARKERS.values()),
    *CLOSERS,
)
# Escape sequences for the first character of any control string or entity that appears in the text.
ENTITIES = {"<": "&lt;", "[": "&lsqb;", "&": "&amp;"}

# Conversations with more examples than this are split into chunks of this size.
EXAMPLES_PER_CHUNK = 32


def _regex_alternation(strings: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, strings))


def escape(text: Column) -> Column:
    """Escape control strings in the text, leaving unambiguous brackets and ampersands unchanged."""
    for character, entity in reversed(ENTITIES.items()):
        suffixes = tuple(
            token[1:]
            for token in (*CONTROL_STRINGS, *ENTITIES.values())
            if token[0] == character
        )
        text = F.regexp_replace(
            text, f"{re.escape(character)}(?={_regex_alternation(suffixes)})", entity
        )
    return text


def unescape(text: Column) -> Column:
    for character, entity in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _build_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Return each conversation's full `transcript` and its example boundaries (`cuts`)."""
    role, text = F.col("role"), F.col("text")
    fallback_opener = F.concat(F.lit(OPEN_ROLE), escape(role), F.lit(CLOSE_ROLE))
    opener = F.coalesce(
        *(F.when(role == name, markers[0]) for name, markers in MARKERS.items()),
        fallback_opener,
    )
    closer = F.coalesce(
        *(F.when(role == name, markers[1]) for name, markers in MARKERS.items()),
        F.lit(CLOSE_OTHER),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rendered = (
        turns.withColumns(
            {
                "n_turns": F.row_number().over(turn_window),
                "is_last": F.lead(role).over(turn_window).isNull(),
            }
        )
        .withColumn("rendered", F.concat(opener, escape(text), closer))
        .withColumn(
            "end", len(BEGIN) + F.sum(F.length("rendered")).over(cumulative_window)
        )
    )
    opener_length, closer_length = map(len, MARKERS[ASSISTANT])
    end, is_reply = F.col("end"), role == ASSISTANT
    boundary = F.struct(
        "n_turns",
        "end",
        F.when(is_reply, end - F.length("rendered") + opener_length)
        .otherwise(end)
        .alias("loss_start"),
        F.when(is_reply, end - closer_length).otherwise(end).alias("loss_stop"),
    )
    return rendered.groupBy("conv_id").agg(
        F.concat_ws(
            "",
            F.lit(BEGIN),
            F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"],
        ).alias("transcript"),
        F.sort_array(
            F.collect_list(
                F.when(is_reply | (F.col("is_last") & keep_unanswered), boundary)
            )
        ).alias("cuts"),
    )


def build_reply_examples(
    conversations: DataFrame, keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per assistant turn: `conv_id`, `example_no`, `n_turns`, `text`, `loss_start`, `loss_stop`.

    The loss mask covers exactly the reply, as the zero-based code point range `[loss_start, loss_stop)`.
    With `keep_unanswered`, turns after the last reply form an extra example with an empty mask, so
    that every turn appears in the output.

    The input must have `conv_id`, `turn`, `role` and `text`; other columns are dropped. A null role or
    text is treated as empty, and text is never truncated. Turns are ordered by number, nulls last,
    with ties broken by role and text. Duplicate rows are kept as separate turns. Rows with a null id
    form one conversation. Each example is a single string, so a conversation must fit in one.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    transcripts = _build_transcripts(turns, keep_unanswered)
    n_examples = F.size("cuts")
    unchunked = transcripts.filter(n_examples <= EXAMPLES_PER_CHUNK).withColumn(
        "skipped", F.lit(0)
    )
    chunked = (
        transcripts.filter(n_examples > EXAMPLES_PER_CHUNK)
        .withColumn(
            "skipped",
            F.explode(F.sequence(F.lit(0), n_examples - 1, F.lit(EXAMPLES_PER_CHUNK))),
        )
        .withColumn("cuts", F.slice("cuts", F.col("skipped") + 1, EXAMPLES_PER_CHUNK))
        .repartition("conv_id", "skipped")
    )
    boundary = F.col("cut")
    return (
        unchunked.unionByName(chunked)
        .select(
            "conv_id",
            "transcript",
            "skipped",
            F.posexplode("cuts").alias("place", "cut"),
        )
        .select(
            "conv_id",
            (F.col("skipped") + F.col("place")).alias("example_no"),
            "cut.n_turns",
            F.substring("transcript", 1, boundary["end"]).alias("text"),
            "cut.loss_start",
            "cut.loss_stop",
        )
    )


def parse_turns(example: Column) -> Column:
    """Parse an example into an array of turns, each with its `role` and unescaped `text`."""

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    def parse_segment(segment: Column) -> Column:
        known_role_cases = [
            F.when(
                segment.startswith(opener),
                build_turn(F.lit(role), F.substr(segment, F.lit(len(opener) + 1))),
            )
            for role, (opener, _) in MARKERS.items()
        ]
        role = F.substr(
            F.substring_index(segment, CLOSE_ROLE, 1), F.lit(len(OPEN_ROLE) + 1)
        )
        return F.coalesce(
            *known_role_cases,
            build_turn(unescape(role), F.substring_index(segment, CLOSE_ROLE, -1)),
        )

    segments = F.split(
        F.substr(example, F.lit(len(BEGIN) + 1)), _regex_alternation(CLOSERS)
    )
    return F.transform(F.array_remove(segments, ""), parse_segment)


def extract_target(example: Column, loss_start: Column, loss_stop: Column) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substring(example, loss_start + 1, loss_stop - loss_start))
