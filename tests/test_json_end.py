"""Texts that continue after their JSON object; made up for the tests."""

from vitrine.operators.ingest import decode_messages

EVENT = '{"event_time":"2026-02-01T00:00:00Z"}'


def test_text_after_the_object_is_malformed(spark):
    texts = [EVENT, f" {EVENT}\n", EVENT + "] x}", EVENT + ',"end"] x}', EVENT + "," + EVENT, EVENT + "}"]
    messages = spark.createDataFrame([*enumerate(texts)], "log_offset long, msg_value string")
    reasons = {r.log_offset: r.reason for r in decode_messages(messages).collect()}
    assert [reasons[k] is None for k in range(len(texts))] == [True, True, False, False, False, False]


def test_repeated_fields_and_long_ids(spark):
    start = EVENT[:-1]
    texts = [
        start + ',"a":1,"a":2,"extra":{"b":1,"b":2}}',
        start + ',"user_id":' + "1234567890" * 4 + "}",
        start + ',"user_id":1.5}',
        start + ',"brand":"x","brand":"y"}',
        start + ",'brand':'x'}",
        start + ',"price":NaN}',
    ]
    messages = spark.createDataFrame([*enumerate(texts)], "log_offset long, msg_value string")
    rows = {r.log_offset: r for r in decode_messages(messages).collect()}
    assert [rows[k].reason for k in range(6)] == [None, None, None, None, "malformed", "malformed"]
    assert [rows[k].user_id for k in range(3)] == [None, "1234567890" * 4, None]
    assert rows[3].brand == "y"
