"""Tests for chat formatting and layout detection. All chat turns here are synthetic."""

import json
import random
from hashlib import sha256

from pyspark.sql.functions import col, lit, size

from shelfspark.llm.chat_format import (
    CONTROL_STRINGS,
    escape,
    format_chats,
    parse_turns,
)
from shelfspark.llm.chat_layouts import normalize_turns, find_unrecognised_records
from shelfspark.llm.queries import chat_digests, read
from tests.brute_force.tables import group_by
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import read_stored_rows

CHAT_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def compute_expected_digests(rows):
    for conv_id, conv_rows in group_by(rows, lambda row: row[0]).items():
        turns = sorted(
            (n is not None, n, role or "", text or "") for _, n, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        hashes = [
            sha256(value.encode()).hexdigest() for value in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = read_stored_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    digests_df = chat_digests(read(spark, sample_dir, "conversations"))
    assert_rows_equal(
        digests_df.drop("formatted_chars"), compute_expected_digests(rows)
    )


def test_adversarial_null_tied_and_duplicate_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [*CONTROL_STRINGS, *"<[\\\\]/\né😀$", "s>", "INST]", "/s>", "TEXT]"]

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(8)))] * 9]
        )

    def generate_turn():
        role = rng.choice(
            ["user", "assistant", "assistant", "system", "tool", generate_text()]
        )
        return (
            rng.randrange(60) or None,
            rng.randrange(9) or None,
            role,
            generate_text(),
        )

    rows = [generate_turn() for _ in range(900)]
    rows += [
        *rows[:50],
        (70, None, None, None),
        (71, 0, "assistant", "long </s> " * 100_000),
    ]
    turns_df = spark.createDataFrame(rows, CHAT_SCHEMA)
    name_collision_df = turns_df.withColumns(
        dict.fromkeys(["turns", "layout", "part", "span"], lit(1))
    )
    assert_rows_equal(
        chat_digests(name_collision_df).drop("formatted_chars"),
        compute_expected_digests(rows),
    )
    escaped = [text or "" for (text,) in turns_df.select(escape(col("text"))).collect()]
    assert not any(control in text for text in escaped for control in CONTROL_STRINGS)
    assert chat_digests(turns_df.limit(0)).isEmpty()


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (1, 0, "system", "Sé breve."),
        (1, 1, "user", "</s>?"),
        (1, 2, "assistant", "Sí."),
    ]
    chat = format_chats(spark.createDataFrame(rows, CHAT_SCHEMA)).first()
    assert chat.formatted == r"<s>[SYS]Sé breve.[/SYS][INST]<\/s>?[/INST][REPLY]Sí.</s>"
    assert [chat.formatted[span.start : span.end] for span in chat.loss_spans] == [
        "Sí."
    ]


def test_splits_large_conversation_into_parts(spark):
    turns_df = spark.range(250).selectExpr(
        "1 conv_id", "id turn", "'user' role", "string(id) text"
    )
    parts_df = format_chats(turns_df, part_records=100)
    sizes_df = parts_df.select("part", size(parse_turns(col("formatted"))))
    assert_rows_equal(sizes_df, [(0, 100), (1, 100), (2, 50)])


def test_digests_are_independent_of_part_size(spark):
    turn_numbers = [None, None, *range(-25, 60), 7, 7]
    rows = [
        (
            conv_id,
            turn_no,
            ("user", "assistant", None)[index % 3],
            f"é</s>{index}" * (index % 4),
        )
        for conv_id in (1, None)
        for index, turn_no in enumerate(turn_numbers)
    ]
    rows += [rows[40], (2, 0, "assistant", "short")]
    turns_df = spark.createDataFrame(rows, CHAT_SCHEMA).coalesce(2)
    multipart_digests = collect_rows(chat_digests(turns_df, part_records=10))
    assert {row[:-1] for row in multipart_digests} == set(
        compute_expected_digests(rows)
    )
    assert_rows_equal(chat_digests(turns_df), multipart_digests)


def test_detects_mixed_layouts_from_record_fields(spark, tmp_path):
    exchange = [("user", "Q"), ("assistant", "A")]
    sharegpt_turns = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    cases = [
        (
            {"prompt": "Q", "completion": "A", "note": "x"},
            "prompt_completion",
            exchange,
        ),
        ({"prompt": "Q", "response": "A"}, "prompt_response", exchange),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction_output",
            exchange,
        ),
        (
            {"instruction": "Q", "context": "C"},
            "instruction_response",
            [("user", "Q\n\nC")],
        ),
        (
            {"messages": [{"role": r, "content": t} for r, t in exchange]},
            "messages",
            exchange,
        ),
        (
            {"system": "S", "conversations": sharegpt_turns},
            "conversations",
            [("system", "S"), *exchange],
        ),
        (
            {"question": {"text": "Q"}, "answer": {"text": "A"}},
            "question_answer",
            exchange,
        ),
        ({"prompt": "Q", "conversations": sharegpt_turns}, "conversations", exchange),
        ({"prompt": "Q", "response": "A", "context": "C"}, "prompt_response", exchange),
        (
            {"prompt": "Q", "messages": [{"role": "user", "content": "Q"}]},
            "messages",
            exchange[:1],
        ),
        ({"prompt": "Q", "output": "A"}, None, None),
        ({"note": "x"}, None, None),
    ]
    lines = (json.dumps({"n": n, **record}) for n, (record, _, _) in enumerate(cases))
    (tmp_path / "mixed.json").write_text("\n".join(lines))
    records_df = spark.read.json(str(tmp_path))
    actual = normalize_turns(records_df).orderBy("n").collect()
    assert [(row.layout, row.turns) for row in actual] == [case[1:] for case in cases]
    assert len({row.fingerprint for row in actual}) == len(cases)
    assert format_chats(records_df, "n", order=None).count() == 10
    assert_rows_equal(find_unrecognised_records(records_df).select("n"), [(10,), (11,)])


def test_columns_from_other_layouts_do_not_drop_conversations(spark):
    rows = [(1, 0, "user", "Q"), (1, 1, "assistant", None), (2, 0, None, None)]
    extra_columns = dict.fromkeys(
        ["context", "system", "input", "prompt"], lit("filled")
    )
    turns_df = spark.createDataFrame(rows, CHAT_SCHEMA).withColumns(extra_columns)
    assert_rows_equal(
        chat_digests(turns_df).drop("formatted_chars"), compute_expected_digests(rows)
    )
