"""Fuzz tests that compare payload and timestamp parsing with Python's parsers.

All inputs are synthetic and deliberately corrupted.
"""

import json
import random

import pyarrow as pa
from pyspark.sql.functions import expr, isnull

from formlake.functions import variants
from formlake.functions.times import format_event_time, parse_event_time, utc_day
from formlake.operators import events
from formlake.schemas import RESPONSE_EVENT_FIELDS
from tests.support import rules
from tests.support.compare import collect_rows

PAYLOAD = json.dumps(
    {
        "question_key": 'a"\\é',
        "answer_numeric": 3,
        "answer_json": {"value": ["b", None, {"c": True}]},
        "unknown": [{"d": "e"}, False],
        "answer_text": None,
    }
)


def generate_mutated_texts(text, tokens, count=20_000):
    rng = random.Random(1)

    def mutate(source):
        start = rng.randrange(len(source) + 1)
        return (
            source[:start]
            + rng.choice(["", *tokens])
            + source[start + rng.choice([0, 1, 1, 6]) :]
        )

    return sorted(
        {mutate(mutate(text) if rng.random() < 0.6 else text) for _ in range(count)}
    )


def create_text_df(spark, texts):
    return spark.createDataFrame(pa.table({"original": texts})).repartition(8)


def test_fuzzed_payloads_match_python_parser(spark):
    texts = generate_mutated_texts(
        PAYLOAD, [*"{}[],:\"'\\ \n\f\0x-+/", "null", "NaN", "//", '"}', "}{"]
    )
    messages_df = create_text_df(spark, texts).select(
        "original",
        expr("binary(original) AS message_value"),
        isnull(expr(variants.parse_sql("original"))).alias("is_broken"),
    )
    for row in collect_rows(
        events.decode_responses(messages_df, keep=["original", "is_broken"])
    ):
        text = row.pop("original")
        assert row.pop("is_broken") == (
            rules.parse_json(text) is rules.INVALID_JSON
        ), repr(text)
        assert row == rules.decode(text, RESPONSE_EVENT_FIELDS), repr(text)


def test_large_and_deeply_nested_payloads_are_not_truncated(spark):
    long_text = "é\\" * 2_000_000
    nested_list = "[" * 500 + '"😀"' + "]" * 500
    payload = f'{{"answer_text": {json.dumps(long_text)}, "answer_json": {{"value": {nested_list}}}}}'
    messages_df = create_text_df(spark, [payload]).selectExpr(
        "binary(original) AS message_value"
    )
    (row,) = collect_rows(events.decode_responses(messages_df))
    assert (row.answer_text, row.answer_json) == (long_text, {"value": nested_list})


def test_duplicate_nested_keys_keep_last_value_in_silver_and_replay(spark):
    raw_json = r'{"b": 1, "a": [{"}": "\":", "\u007d": {}}, [], "b"], "b": {"c": null, "c": "😀"}}'
    expected = '{"b":{"c":"😀"},"a":[{"}":{}},[],"b"]}'
    payload = f'{{"answer_text": {raw_json}, "question_key": {json.dumps(raw_json)}, "answer_json": {{"value": {raw_json}}}}}'
    messages_df = create_text_df(spark, [payload]).selectExpr(
        "binary(original) AS message_value",
        "0 AS topic_partition",
        "0L AS topic_offset",
    )
    (silver_row,) = collect_rows(events.decode_responses(messages_df))
    (replayed_row,) = collect_rows(events.decode_responses_losslessly(messages_df))
    assert silver_row.pick("answer_text", "answer_json", "question_key") == (
        expected,
        {"value": expected},
        raw_json,
    )
    assert (replayed_row.answer_text, json.loads(replayed_row.answer_json)) == (
        expected,
        {"value": json.loads(expected)},
    )


def test_random_nested_values_match_python_serialization(spark):
    rng = random.Random(2)

    def generate_json(depth):
        items = [
            generate_json(depth - 1) for _ in range(rng.randrange(4) if depth else 0)
        ]
        members = ", ".join(
            f"{json.dumps(rng.choice(['a', 'b', '', '":', '{']))}: {item}"
            for item in items
        )
        scalar = json.dumps(rng.choice([None, True, -7, "", "]", "\\", '","', "é"]))
        return rng.choice(
            [scalar, f"[{','.join(items)}]", f"{{{members}}}", f"{{{members}}}"]
        )

    texts = [
        f'{{"answer_text": {generate_json(4)}, "answer_json": {generate_json(4)}}}'
        for _ in range(2000)
    ]
    messages_df = create_text_df(spark, texts).selectExpr(
        "original", "binary(original) AS message_value"
    )
    for row in collect_rows(events.decode_responses(messages_df, keep=["original"])):
        text = row.pop("original")
        assert row == rules.decode(text, RESPONSE_EVENT_FIELDS), text


def test_fuzzed_timestamps_match_python_parser(spark):
    timestamps = generate_mutated_texts(
        "2024-02-29T23:59:50.250000+02:30", [*"0123569:-+.TZ ", "٣"]
    )
    parsed_df = create_text_df(spark, timestamps).withColumn(
        "time", parse_event_time("original")
    )
    formatted_df = parsed_df.withColumns(
        {"day": utc_day("time"), "text": format_event_time("time")}
    )
    for row in collect_rows(formatted_df):
        assert row.time == rules.event_ts(row.original), row.original
        if row.time:
            assert (row.day, row.text) == (
                row.time.date(),
                row.time.replace(tzinfo=None).isoformat(),
            )
