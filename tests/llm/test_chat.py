"""Tests for expanding conversations into prefix-target examples. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    create_df,
    uses_python_udf,
    with_clashing_columns,
)
from tripflow.llm.chat import ChatTemplate, expand_targets, trainable_text
from tripflow.llm.queries import compute_chat_digests


def create_turns_df(spark, records):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(create_df(spark, records, schema))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_becomes_example_with_full_context_and_loss_on_reply_only(spark):
    turns = zip(["user", "assistant"] * 3, ["hi", "é🙂", "more", "</s>", "bye"])
    turns_df = create_turns_df(
        spark, [(1, i, *turn) for i, turn in reversed(list(enumerate(turns)))]
    )
    examples_df = expand_targets(turns_df).withColumn("trained", trainable_text())
    first, second = examples_df.orderBy("n_turns").collect()
    assert first.text == "<s>[INST]user[/INST]hi</s>[INST]assistant[/INST]é🙂</s>"
    assert (
        second.text
        == first.text + "[INST]user[/INST]more</s>[INST]assistant[/INST]<\\/s></s>"
    )
    assert first.text[first.loss_start : first.loss_end] == first.trained == "é🙂"
    assert (second.trained, second.n_turns, second.is_whole) == ("</s>", 4, False)
    assert not uses_python_udf(examples_df)


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    template = ChatTemplate(reserved=("<|tool|>",))
    rng = random.Random(0)
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "/s>",
        "INST]",
        "/INST]",
        "|tool|>",
        "$1",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(2000)] + [
        "a<b [c] \\n"
    ]
    escaped_col = template.escape(F.col("text"))
    texts_df = create_df(spark, zip(texts), "text string")
    results = texts_df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect()
    for text, escaped, unescaped in results:
        assert unescaped == text
        assert not any(
            c in escaped for c in ("<s>", "</s>", "[INST]", "[/INST]", "<|tool|>")
        )
    assert results[-1][0] == results[-1][1]


@pytest.mark.parametrize("reserved", ["x", "<<SYS>>", "a\\b", "<s>x", "</s>"])
def test_rejects_ambiguous_control_strings(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(reserved,))


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        1: [(0, "user", "never answered")],
        2: [
            (0, "assistant", None),
            (0, "assistant", None),
            (1, None, ""),
            (None, "user", "last"),
        ],
        3: [
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "x[/INST]", "</s>[INST] ok [/INST]"),
        ],
        4: [(i, ("user", "assistant")[i % 2], f"turn {i} <") for i in range(151)],
        5: [(0, "user", "long " * 200_000), (1, "assistant", "</s>" * 50_000)],
        None: [(i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    }
    records = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    random.Random(0).shuffle(records)
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        replies = "".join(text or "" for _, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    actual_df = compute_chat_digests(create_turns_df(spark, records)).drop(
        "formatted_chars"
    )
    assert row_multiset(actual_df) == dict.fromkeys(expected, 1)


def test_empty_input_produces_no_examples(spark):
    assert (
        expand_targets(create_turns_df(spark, []), keep_unanswered=True).collect() == []
    )
