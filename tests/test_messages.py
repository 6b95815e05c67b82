"""Test message parsing and validation. All message bodies, including the corrupt ones, are synthetic."""

import pytest

from tagtrail import schemas
from tagtrail.feeds import ITEM, THRESHOLD
from tagtrail.operators.messages import parse_and_validate_messages
from tests.support import at, create_df, collect_records


def body(extra_fields: str = "", time: str = "2025-03-15T00:00:01Z") -> str:
    return f'{{"epc":"a","observationTime":"{time}"{"," if extra_fields else ""}{extra_fields}}}'


REJECTION_REASONS = {
    None: "malformed",
    "": "malformed",
    "heartbeat": "malformed",
    "null": "malformed",
    f"[{body()}]": "malformed",
    body()[:-1]: "malformed",
    body() + " trailing": "malformed",
    body() + "," + body(): "malformed",
    body() + "]}": "malformed",
    body().replace('"', "'"): "malformed",
    body('"toX":NaN'): "malformed",
    body('"toX":"Infinity"'): "malformed",
    body('"toX":"1e999"'): "malformed",
    body('"toX":"1,5"'): "malformed",
    body('"toX":"1d"'): "malformed",
    body('"toX":""'): "malformed",
    body('"toX":"1\\n"'): "malformed",
    body('"toX":{"value":1}'): "malformed",
    body('"other":"\\q"'): "malformed",
    '{"toX":true}': "malformed",
    "{}": "no_epc",
    '{"epc":""}': "no_epc",
    '{"EPC":"a","reader":{"epc":"a"}}': "no_epc",
    '{"epc":"a"}': "bad_time",
    '{"epc":"a","observationTime":1742000000}': "bad_time",
    body(time="2025-03-15"): "bad_time",
    body(time="2025-02-29T00:00:00Z"): "bad_time",
    body(time="2025-03-15T24:00:00Z"): "bad_time",
    body(time="2025-03-15T00:00:60Z"): "bad_time",
    body(time="0001-01-01T00:00:00+02:00"): "bad_time",
    body(time="9999-12-31T23:00:00-02:00"): "bad_time",
    body(time="2025-03-15T00:00:00+0200"): "bad_time",
    body(time=" 2025-03-15T00:00:00Z"): "bad_time",
    body(time="2025-03-15T00:00:00Z\\n"): "bad_time",
    body(f'"toZone":"{"x" * 129}"'): "too_long",
    body(f'"toZone":"{"😀" * 128}"'): None,
    body(f'"jobName":"{"x" * 129}"'): None,
    body('"confidence":"n/a","corrupt":"x","closed":false'): None,
    f" \n{body()}\r\n": None,
}

FIELD_PARSING_CASES = [
    (body('"toX":null'), "to_x", 0.0),
    (body('"toX":"-1.5"'), "to_x", -1.5),
    (body('"toX":0.30000000000000004'), "to_x", 0.1 + 0.2),
    (body('"toFloor":2'), "to_floor", "2"),
    (body('"toZone":""'), "to_zone", ""),
    (body('"toZone":" \\u00e9\\"\\n"'), "to_zone", ' é"\n'),
    (body(), "to_zone", None),
    (body(time="2025-03-15T00:00:01"), "obsv_time", at(1)),
    (body(time="2025-03-14T20:30:01-03:30"), "obsv_time", at(1)),
    (body(time="2025-03-15T00:00:01.999999999999Z"), "obsv_time", at(1.999999)),
]


def inspect_message_bodies(spark, feed, bodies):
    messages_df = create_df(
        spark,
        [{"msg_id": 1, "received_at": at(0), "body": text} for text in bodies],
        schemas.MESSAGE,
    )
    return {
        row["body"]: row
        for row in collect_records(parse_and_validate_messages(messages_df, feed))
    }


@pytest.fixture(scope="module")
def inspected(spark):
    return inspect_message_bodies(
        spark, ITEM, [*REJECTION_REASONS, *(text for text, _, _ in FIELD_PARSING_CASES)]
    )


def test_assigns_first_matching_rejection_reason(inspected):
    assert {
        text: inspected[text]["reason"] for text in REJECTION_REASONS
    } == REJECTION_REASONS


@pytest.mark.parametrize(("text", "column", "value"), FIELD_PARSING_CASES)
def test_parses_json_fields_into_typed_columns(inspected, text, column, value):
    assert (inspected[text]["reason"], inspected[text][column]) == (None, value)


def test_threshold_feed_validates_only_its_own_fields(spark):
    expected_reasons = {
        body('"toX":"n/a","thresholdId":"n/a"'): None,
        body('"confidence":"n/a"'): "malformed",
        body(f'"jobName":"{"x" * 129}"'): "too_long",
    }
    assert {
        text: row["reason"]
        for text, row in inspect_message_bodies(
            spark, THRESHOLD, expected_reasons
        ).items()
    } == expected_reasons


@pytest.mark.parametrize("feed", [ITEM, THRESHOLD], ids=["item", "threshold"])
def test_string_fields_preserve_numeric_literals_verbatim(spark, feed):
    literals = [
        "1.50",
        "0.0001",
        "12345678.5",
        "1e3",
        "-0",
        "1E+999",
        '[1.0,"2.50",{"a\\"":-3.10}]',
        "true",
    ]
    expected_zones = {
        body(
            f'"toZone" : {literal},"toX":1.50,"confidence":1.50,"jobId":"2.50"'
        ): literal
        for literal in literals
    }
    expected_zones[
        body('"to\\u005aone":2.50,"toX":1.50,"confidence":1.50,"jobId":"2.50"')
    ] = "2.50"
    rows_by_body = inspect_message_bodies(spark, feed, expected_zones)
    assert {
        text: row["to_zone"] for text, row in rows_by_body.items()
    } == expected_zones
    assert {
        (row.get("to_x", row.get("confidence")), row["job_id"])
        for row in rows_by_body.values()
    } == {(1.5, "2.50")}


@pytest.mark.parametrize("feed", [ITEM, THRESHOLD], ids=["item", "threshold"])
def test_rejects_json_injection_and_invalid_number_syntax(spark, feed):
    injection_suffixes = [
        '],"x":[1',
        '],"found":[' + body(),
        ',{"epc":"a"}]}',
        ',{"x":[1',
        ',{"x":"',
    ]
    invalid_bodies = [
        body(f'"toZone":1.5,{field}')
        for field in ("1:2", '"a":01', '"a":1.', '"a":.5', '"a":1 2')
    ]
    rows_by_body = inspect_message_bodies(
        spark,
        feed,
        [*(body() + suffix for suffix in injection_suffixes), *invalid_bodies],
    )
    assert {row["reason"] for row in rows_by_body.values()} == {"malformed"}
