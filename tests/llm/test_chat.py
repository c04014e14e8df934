"""Tests for chat layouts and chat template round trips. All conversations are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelstats.llm import chat, jobs
from reelstats.llm.chat.layouts import field_paths, schema_fingerprint
from tests.llm.texts import EDGE_CASE_TEXTS, column, generate_text, read_sample_rows
from tests.support import assert_rows_equal, make_df

CONVERSATION = [("user", "Hi"), ("assistant", "Yo")]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "bot", "content": "Yo"},
            ]
        },
        CONVERSATION,
    ),
    (
        {"messages": [{"role": "tool", "content": [{"text": "a"}] * 2}]},
        [("tool", "a\n\na")],
    ),
    (
        {"messages": [{"role": None, "content": None}, {"content": 42}]},
        [("", ""), ("", "42")],
    ),
    ({"conversations": [{"from": "human", "value": "\ud800"}]}, [("user", "\ufffd")]),
    ({"contents": [{"role": "model", "parts": [{"text": "Yo"}]}]}, CONVERSATION[1:]),
    (
        {"dialogue": {"turns": [{"speaker": "user", "utterance": "Hi"}]}},
        CONVERSATION[:1],
    ),
    ({"instruction": "Hi", "input": "", "output": "Yo", "id": 5}, CONVERSATION),
    (
        {"instruction": "Say", "input": "Yo", "output": "Yo"},
        [("user", "Say\n\nYo"), CONVERSATION[1]],
    ),
    (
        {"system": "Be kind", "prompt": "Hi", "completion": "Yo"},
        [("system", "Be kind"), *CONVERSATION],
    ),
    (
        {"history": [dict(CONVERSATION)], "prompt": "Hi", "response": "Yo"},
        CONVERSATION * 2,
    ),
    ({"prompt": "Hi", "chosen": "Yo", "rejected": "No"}, CONVERSATION),
    ({"question": "Hi", "answer": "Yo"}, CONVERSATION),
    ({"title": "Hi"}, None),
    ([1, 2], None),
]
FRAGMENTS = [
    "#",
    "###",
    "</turn>",
    "<",
    "\\",
    "\\{23}",
    "{3c}",
    ":",
    ": ",
    "\n",
    "assistant",
    "<|e|>",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=8
).map("".join)


def as_pairs(turns: list[dict] | None) -> list[tuple] | None:
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_extracts_turns_from_each_layout_and_keeps_unrecognized_records(spark):
    texts = [json.dumps(record) for record, _ in RECORDS] + [
        None,
        "",
        "{broken",
        "[" * 50_000,
    ]
    converted = chat.with_turns(
        make_df(spark, "doc_id long, record string", enumerate(texts))
    )
    expected = [turns for _, turns in RECORDS] + [None] * 4
    assert list(map(as_pairs, column(converted, "turns"))) == expected


def test_extracts_turns_from_struct_with_custom_layout(spark):
    layout = chat.Layout("mail", (chat.Say(("mail.body",), role_path="mail.sender"),))
    record = F.expr(
        "named_struct('mail', named_struct('sender', 'human', 'body', 'Hi'))"
    )
    records = spark.range(1).select(F.col("id").alias("doc_id"), record.alias("record"))
    assert (
        as_pairs(column(chat.with_turns(records, [layout]), "turns")[0])
        == CONVERSATION[:1]
    )


def test_schema_fingerprint_depends_only_on_field_paths():
    paths = field_paths({"a": [{"b": 1}, {"c": None}], "d": "x"})
    assert paths == {"a", "a[]", "a[].b", "a[].c", "d"}
    assert schema_fingerprint(paths) == schema_fingerprint(
        field_paths({"d": 0, "a": [{"c": 2, "b": 3}]})
    )
    assert schema_fingerprint(paths) != schema_fingerprint(
        field_paths({"d": 0, "a": {"c": 2, "b": 3}})
    )


def test_template_renders_expected_text_and_loss_spans():
    text, spans = chat.Template().render(
        [("user", "\\###"), ("assistant", "🙂</turn>")]
    )
    assert (
        text == "### user: \\\\\\{23}##</turn>\n### assistant: 🙂\\{3c}/turn></turn>\n"
    )
    assert [text[start:end] for start, end in spans] == ["🙂\\{3c}/turn>"]


@settings(max_examples=400)
@given(
    st.sampled_from([chat.Template(), chat.Template("<|s|>", "<|e|>")]),
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        )
    ),
)
def test_escaping_prevents_turn_delimiter_injection(template, turns):
    text, spans = template.render(turns)
    assert template.parse(text) == turns
    assert text.count(template.opening) == text.count(template.closing) == len(turns)
    loss_texts = [template.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_rejects_ambiguous_templates_and_malformed_text():
    with pytest.raises(ValueError, match="closing"):
        chat.Template(closing="$$")
    with pytest.raises(ValueError, match="template"):
        chat.Template().parse("### user: cut short")


def test_gather_turns_orders_rows_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "user", "n")] * 2
    turns_df = make_df(
        spark, "conv_id long, turn long, role string, text string, turns int", rows
    )
    grouped = chat.gather_turns(turns_df).selectExpr("conv_id", "part", "turns.text")
    assert_rows_equal(
        grouped, [(1, 0, ["", "a", "b"]), (1, None, ["z"]), (None, 0, ["n", "n"])]
    )


def test_formatting_report_round_trips_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    rows = [
        (i, 0, json.dumps({"prompt": "Hi", "completion": t}))
        for i, t in enumerate(texts)
    ]
    records = make_df(
        spark, "conv_id long, part int, record string", rows + [(None, None, None)]
    )
    expected = [(i, 2, len(text or "")) for i, text in enumerate(texts)] + [
        (None, 0, 0)
    ]
    assert_rows_equal(
        jobs.formatting_report(records)["conv_id", "n_turns", "loss_chars"], expected
    )
    assert_rows_equal(jobs.formatting_report(records.limit(0)), [])


def test_multipart_digests_match_unsplit_conversation(spark, like_a_cluster):
    turns = [(1, i, "assistant", str(i)) for i in range(-50, 2000)] + [
        (1, None, "user", "bye")
    ]
    turns_df = make_df(
        spark, "conv_id long, turn long, role string, text string", turns[::-1]
    )
    parts = chat.with_formatted_text(chat.gather_turns(turns_df, turns_per_part=100))
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    loss_text = "".join(text for *_, text in turns[:-1])
    full_text, _ = chat.Template().render(turn[2:] for turn in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    expected = (1, len(turns), digests[0], len(loss_text), digests[1], len(full_text))
    assert parts.count() == 22
    assert_rows_equal(
        chat.digest_conversations(chat.with_parsed_text(parts)), [expected]
    )


def test_is_whole_fast_path_requires_single_first_part_and_matches_streamed_digests(
    spark,
):
    turn_numbers = {1: [0, 9], 2: [0, 10], 3: [0, None], 4: [-1, 0], 5: [25], None: [3]}
    rows = [
        (conv_id, turn, "assistant", text)
        for conv_id, turns in turn_numbers.items()
        for turn in turns
        for text in EDGE_CASE_TEXTS
    ]
    turns_df = make_df(
        spark, "conv_id long, turn long, role string, text string, is_whole int", rows
    )
    grouped = chat.gather_turns(turns_df, turns_per_part=10)
    assert grouped.count() == 9
    assert_rows_equal(
        grouped.where("is_whole").select("conv_id", "part"), [(1, 0), (None, 0)]
    )
    parsed = chat.with_parsed_text(chat.with_formatted_text(grouped))
    streamed = chat.digest_conversations(parsed.drop("is_whole")).collect()
    assert_rows_equal(chat.digest_conversations(parsed), list(map(tuple, streamed)))


def test_job_output_parses_back_to_sample_turns(spark, sample):
    parsed = chat.with_parsed_text(jobs.formatted_conversations(spark, sample))
    turns = parsed.selectExpr("conv_id", "posexplode(turns)").select(
        "conv_id", "pos", "col.*"
    )
    assert_rows_equal(
        turns, [tuple(row.values()) for row in read_sample_rows("conversations")]
    )
