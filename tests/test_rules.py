"""The screening rules on their boundary cases, and the messages to reject."""

import json

import pytest
from helpers import MISSING, message, messages_frame
from pyspark.sql import functions as F

from orderguard.functions.codec import decode_messages
from orderguard.operators.rules import prescreen, score_orders

# (country, quantity, amount, voucher, time, status, reasons, prescreen)
BOUNDARIES = [
    ("ID", 1, 100000, None, "12:00:00", "genuine", "", "SENT"),
    ("SG", 1, 100000, None, "12:00:00", "frauds", "Foreign Location", "FLAGGED"),
    (None, 1, 100000, None, "12:00:00", "frauds", "Foreign Location", "FLAGGED"),
    ("id", 1, 100000, None, "12:00:00", "frauds", "Foreign Location", "FLAGGED"),
    ("ID", 100, 6000000, None, "02:00:00", "genuine", "", "SENT"),
    ("ID", 101, 6000000, None, "00:00:00", "frauds", "High Qty (101) at Night", "FLAGGED"),
    ("ID", 101, 6000000, None, "03:59:59", "frauds", "High Qty (101) at Night", "FLAGGED"),
    ("ID", 101, 6000000, None, "04:00:00", "genuine", "", "FLAGGED"),
    ("ID", 1, 100000000, None, "01:00:00", "genuine", "", "SENT"),
    ("ID", 1, 100000001, None, "01:00:00", "frauds", "High Amount at Night", "FLAGGED"),
    ("ID", 1, 100000001, None, "23:59:59", "genuine", "", "FLAGGED"),
    ("ID", 1, 4999999, "V1", "12:00:00", "frauds", "Voucher Abuse", "SENT"),
    ("ID", 1, 5000000, "V1", "12:00:00", "genuine", "", "SENT"),
    ("ID", 1, 1000, "", "12:00:00", "genuine", "", "SENT"),
    ("US", 150, 200000000, "V1", "02:00:00", "frauds",
     "Foreign Location, High Qty (150) at Night, High Amount at Night", "FLAGGED"),
    ("MY", 101, 4000000, "V1", "02:00:00", "frauds",
     "Foreign Location, High Qty (101) at Night, Voucher Abuse", "FLAGGED"),
    ("ID", 1, "Rp.1,500,000", "V1", "12:00:00", "frauds", "Voucher Abuse", "SENT"),
    ("ID", 101, 6000000, None, "02:00:00+07:00", "frauds", "High Qty (101) at Night", "FLAGGED"),
]


def _scored(spark, payloads):
    decoded = decode_messages(messages_frame(spark, payloads))
    valid = decoded.where("is_valid")
    out = score_orders(valid).withColumn(
        "prescreen", prescreen(F.col("quantity"), F.col("amount"), F.col("country")))
    return {r["msg_offset"]: r for r in out.collect()}, decoded


def test_rule_boundaries(spark):
    payloads = [message(order_id=str(i), country=c, quantity=q, amount=a, voucher_code=v,
                        created_date=f"2025-01-01T{t}")
                for i, (c, q, a, v, t, *_rest) in enumerate(BOUNDARIES)]
    rows, _ = _scored(spark, payloads)
    assert len(rows) == len(BOUNDARIES)
    for i, (*_inputs, status, reasons, flag) in enumerate(BOUNDARIES):
        row = rows[i]
        assert row["status"] == status, (i, row)
        assert row["reasons_text"] == reasons, (i, row)
        assert row["prescreen"] == flag, (i, row)


def test_space_voucher_counts_as_voucher(spark):
    rows, _ = _scored(spark, [message(voucher_code=" ", amount=1000)])
    assert rows[0]["reasons"] == ["Voucher Abuse"]


# Deliberately broken messages, made up for the test.
REJECTS = [
    '{"order_id": "1", "user_id": "U1"',
    "[1, 2]",
    None,
    message(order_id=None),
    message(quantity=None),
    message(amount=None),
    message(created_date=None),
    message(quantity="3"),
    message(quantity=3.0),
    message(amount=1500.0),
    message(amount="Rp 5"),
    message(amount="Rp.1.500.000"),
    message(created_date="not-a-date"),
    message(created_date="2025-02-30T10:00:00"),
    message(created_date="2025-01-01T24:00:00"),
    message(created_date="2025-01-01T02:00:00+25:00"),
    message(created_date="2025"),
    message(user_id="U" * 51),
    message(quantity=2**31),
    message(amount=2**31),
    message(voucher_code=MISSING),
    message(country=MISSING),
]


@pytest.mark.parametrize("payload", REJECTS)
def test_rejected_messages(spark, payload):
    decoded = decode_messages(messages_frame(spark, [payload])).collect()
    assert len(decoded) == 1
    row = decoded[0]
    assert row["is_valid"] is False
    assert row["reject_reason"]
    assert row["order_id"] is None and row["amount"] is None


def test_accepted_shapes(spark):
    payloads = [
        message(created_date="2025-01-01"),
        message(created_date="2025-01-01 03:00:00"),
        message(created_date="2025-01-01T03:00:00-05:30"),
        message(amount="1500"),
        message(amount="Rp.1,500,000"),
        message(quantity=-1),
        message(note="x" * 5000),
        '{"created_date": "2025-01-01T01:00:00", "country": "ID", "voucher_code": null, '
        '"amount": 5, "quantity": 1, "product_id": "P1", "user_id": "U1", "order_id": "9"}',
    ]
    rows = decode_messages(messages_frame(spark, payloads)).orderBy("msg_offset").collect()
    assert [r["is_valid"] for r in rows] == [True] * len(payloads)
    assert [r["created_date"].hour for r in rows[:3]] == [0, 3, 3]
    assert [r["amount"] for r in rows[3:5]] == [1500, 1500000]
    assert rows[4]["amount_text"] == "Rp.1,500,000"


def test_batch_decode_writes_the_quarantine(spark, small):
    from orderguard.plans import screening
    from orderguard.session import work_dir

    target = f"{work_dir(spark, 'test-quarantine')}/messages"
    screening.quarantine_messages(spark, small, target)
    quarantined = spark.read.parquet(target)
    decoded = screening.decoded_order_messages(spark, small)
    assert quarantined.count() == decoded.where("not is_valid").count() > 0
    assert quarantined.where("reject_reason is null").count() == 0


def test_trailing_and_quoted_payloads_are_rejected(spark):
    good = message()
    # Payloads corrupted on purpose for this test.
    payloads = [good, good.replace('"', "'"), good + " x", good + "}", good + good, good + "," + good, f"[{good}]", "null",
                message(created_date="2025-01-01T12:00:00\n"), message(amount="1500\n"), good + "\n",
                good + "]", good + "] junk", good + "][", good + ',{"_end":"0"}]', good + ',{"_end":"0"}']
    rows = decode_messages(messages_frame(spark, payloads)).orderBy("msg_offset").collect()
    assert [r.msg_offset for r in rows if r.is_valid] == [0, 10]
    assert all(r.reject_reason for r in rows if not r.is_valid)


def test_message_fields_come_from_the_top_level(spark):
    from orderguard.functions.codec import message_field_text, message_string
    from orderguard.functions.numbers import clean_integer

    # (payload, amount text, cleaned amount, created_date if it is text); made up for this test.
    cases = [('{"note":{"amount":5},"amount":"Rp.1,500"}', "Rp.1,500", 0, None),
             ('{"items":[{"amount":9}],"amount":3}', "3", 3, None),
             ('{"amount":50918889.0,"created_date":"2025-01-01"}', "50918889.0", 50918889, "2025-01-01"),
             ('{"amount":12.9999999999999999999,"created_date":5}', "12.9999999999999999999", 12, None),
             ('{"amount":1,"created_date":"a","created_date":"b"}', "1", 1, "b"),
             ('{"amount":null}', None, 0, None)]
    df = spark.createDataFrame([(k, c[0]) for k, c in enumerate(cases)], "k int, payload string")
    text = message_field_text(F.col("payload"), "amount")
    got = df.select("k", text.alias("t"), clean_integer(text).alias("n"), message_string(F.col("payload"), "created_date").alias("d")).orderBy("k").collect()
    assert [(r.t, r.n, r.d) for r in got] == [c[1:] for c in cases]


def test_largest_order_line_is_priced(spark):
    from orderguard.operators.pricing import price_orders

    top = 2**31 - 1
    lines = spark.createDataFrame([(top, top, "V1"), (top, top, None), (15, 1, "V1")], "base_price int, quantity int, voucher_code string")
    assert [r.priced_amount for r in price_orders(lines).collect()] == [top * top * 9 // 10, top * top, 13]


def test_times_and_amounts_are_read_once_per_message(spark, capsys):
    decode_messages(messages_frame(spark, [message()])).explain()
    plan = capsys.readouterr().out
    assert plan.count("RLIKE(created_date") == 1
    assert plan.count("RLIKE(replace(replace(amount") == 1


def test_alert_documents_keep_null_users_and_any_text(spark):
    from orderguard.functions.codec import alert_payload

    # User ids made up for this test, one of them with JSON inside.
    rows = spark.createDataFrame([(None,), ('U"inline":null,\\"',)], "user_id string")
    got = rows.select("user_id", alert_payload(F.lit("7"), F.col("user_id"), F.lit("Rp.5"), F.lit("Foreign Location")).alias("doc")).collect()
    for r in got:
        assert json.loads(r.doc) == {"embeds": [{"title": "FRAUD DETECTED: 7", "color": 15548997, "fields": [
            {"inline": True, "name": "User", "value": r.user_id}, {"inline": True, "name": "Amount", "value": "Rp.5"},
            {"name": "Reason", "value": "Foreign Location"}]}]}


# Messages corrupted on purpose for the test, with the codes that they must get.
REJECTION_CODES = [
    (None, ["not_an_object"]), ("", ["not_an_object"]), ("[1, 2]", ["not_an_object"]), (message() + "]", ["not_an_object"]), ("7", ["not_an_object"]),
    ("{}", [f"{key}:missing" for key in ("order_id", "user_id", "product_id", "quantity", "amount", "voucher_code", "country", "created_date")]),
    (message(order_id=None, amount=None), ["order_id:null", "amount:null"]),
    (message(quantity=None, created_date=None), ["quantity:null", "created_date:null"]),
    (message(quantity="3"), ["quantity:malformed"]), (message(quantity=3.0), ["quantity:malformed"]), (message(quantity=True), ["quantity:malformed"]),
    (message(quantity=2**31), ["quantity:out_of_range"]), (message(quantity=10**25), ["quantity:out_of_range"]), (message(quantity=-(10**45)), ["quantity:out_of_range"]),
    (message(amount="Rp 5"), ["amount:malformed"]), (message(amount=1500.0), ["amount:malformed"]), (message(amount="x" * 60), ["amount:malformed"]),
    (message(amount="Rp.9,999,999,999"), ["amount:out_of_range"]), (message(amount=10**25), ["amount:out_of_range"]),
    (message(created_date="2025-02-30"), ["created_date:malformed"]), (message(created_date=""), ["created_date:malformed"]),
    (message(user_id="U" * 51, voucher_code="V" * 51, country=MISSING), ["user_id:too_long", "voucher_code:too_long", "country:missing"]),
    (message(order_id="1" * 51, quantity="x", created_date="x"), ["order_id:too_long", "quantity:malformed", "created_date:malformed"]),
]


def test_rejection_codes(spark):
    from orderguard.functions.codec import rejection_codes

    decoded = decode_messages(messages_frame(spark, [payload for payload, _ in REJECTION_CODES] + [message(), message(user_id=None, amount="Rp.5")]))
    rows = decoded.select("msg_offset", "is_valid", rejection_codes(F.col("payload")).alias("codes")).orderBy("msg_offset").collect()
    assert [r.codes for r in rows] == [codes for _, codes in REJECTION_CODES] + [[], []]
    assert [r.is_valid for r in rows] == [False] * len(REJECTION_CODES) + [True, True]
