"""Properties checked against plain-Python statements of the same rules."""

import datetime as dt
import json
import re
from fractions import Fraction

from helpers import message, messages_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderguard.functions.codec import decode_messages, encode_orders
from orderguard.functions.numbers import parse_amount, percentage
from orderguard.functions.times import wall_clock
from orderguard.schemas import ORDERS

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _py_amount(text):
    s = text.replace("Rp.", "").replace(",", "")
    if re.fullmatch(r"[+-]?[0-9]+", s) and -(2**63) <= int(s) < 2**63:
        return int(s)
    return None


def _py_percentage(part, whole):
    if whole == 0:
        return None
    q = Fraction(part, whole) * 100
    sign = -1 if q < 0 else 1
    hundredths = int(abs(q) * 100 + Fraction(1, 2))
    return sign * hundredths / 100


def _py_wall(text):
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
                     r"(?:[+-]([0-9]{2}):([0-9]{2}))?)?", text)
    if not m or (m.group(3) and (int(m.group(3)) > 23 or int(m.group(4)) > 59)):
        return None
    try:
        return dt.datetime.strptime(f"{m.group(1)} {m.group(2) or '00:00:00'}",
                                    "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


amount_texts = st.one_of(
    st.from_regex(r"(Rp\.)?[+-]?[0-9,.]{1,14}", fullmatch=True),
    st.text(alphabet="Rp., 0123456789-+", max_size=12),
    st.integers(-(2**64), 2**64).map(str),
)
clock_texts = st.one_of(
    st.from_regex(r"20[0-9]{2}-[0-1][0-9]-[0-3][0-9]([T ][0-2][0-9]:[0-6][0-9]:[0-6][0-9]"
                  r"([+-][0-2][0-9]:[0-6][0-9])?)?", fullmatch=True),
    st.text(max_size=30),
)


@SETTINGS
@given(st.lists(amount_texts, min_size=50, max_size=200))
def test_parse_amount_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"))).collect()]
    assert got == [_py_amount(t) for t in texts]


@SETTINGS
@given(st.lists(clock_texts, min_size=50, max_size=200))
def test_wall_clock_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(wall_clock(F.col("t"))).collect()]
    assert got == [_py_wall(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**12, 10**12)),
                min_size=50, max_size=200))
def test_percentage_rounds_half_away_from_zero(spark, pairs):
    pairs = pairs + [(27155, 100000), (1, 8), (-1, 8), (2, 3), (0, 5), (5, 0)]
    df = spark.createDataFrame(pairs, "p bigint, w bigint")
    got = [r[0] for r in df.select(percentage(F.col("p"), F.col("w"))).collect()]
    assert got == [_py_percentage(p, w) for p, w in pairs]


order_rows = st.tuples(
    st.from_regex(r"[0-9]{12}", fullmatch=True),
    st.one_of(st.none(), st.text(max_size=10)), st.one_of(st.none(), st.text(max_size=10)),
    st.integers(-(2**31), 2**31 - 1), st.integers(-(2**31), 2**31 - 1),
    st.one_of(st.none(), st.just(""), st.text(max_size=10)),
    st.one_of(st.none(), st.sampled_from(["ID", "SG", "id", " ID"])),
    st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)).map(
        lambda d: d.replace(microsecond=0)),
)


@SETTINGS
@given(st.lists(order_rows, min_size=20, max_size=100, unique_by=lambda r: r[0]))
def test_encode_then_decode_gives_the_row_back(spark, rows):
    orders = spark.createDataFrame([(*r, "genuine") for r in rows], ORDERS)
    encoded = encode_orders(orders).collect()
    for r in encoded:
        assert set(json.loads(r.value)) == {"order_id", "user_id", "product_id", "quantity",
                                            "amount", "voucher_code", "country", "created_date"}
    frame = messages_frame(spark, [r.value for r in encoded])
    back = decode_messages(frame).collect()
    assert all(r.is_valid for r in back)
    got = sorted((r.order_id, r.user_id, r.product_id, r.quantity, r.amount, r.voucher_code,
                  r.country, r.created_date) for r in back)
    assert got == sorted(rows)


def test_note_key_and_key_order_do_not_matter(spark):
    a = message(order_id="1")
    b = json.dumps(dict(reversed(list(json.loads(a).items()))) | {"note": "y" * 10000})
    rows = decode_messages(messages_frame(spark, [a, b])).collect()
    assert rows[0].is_valid and rows[1].is_valid
    assert rows[0].created_date == rows[1].created_date


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**6), st.sampled_from(["K1", "K2", "K3", "k1", " K1"]),
                          st.text(max_size=3)), min_size=1, max_size=60, unique_by=lambda r: r[0]),
       st.lists(st.sampled_from(["K1", "K2", "K9"]), max_size=3, unique=True))
def test_first_write_wins_is_idempotent(spark, batch_rows, stored_ids):
    from orderguard.operators.keyed import insert_if_absent

    batch = spark.createDataFrame(batch_rows, "seq bigint, user_id string, name string")
    stored = spark.createDataFrame([(k,) for k in stored_ids], "user_id string")
    first = insert_if_absent(batch, stored, "user_id", "seq").collect()
    want = {}
    for seq, key, name in sorted(batch_rows):
        if key not in stored_ids and key not in want:
            want[key] = (seq, name)
    assert {r.user_id: (r.seq, r.name) for r in first} == want
    stored_after = stored.unionByName(
        spark.createDataFrame([(r.user_id,) for r in first], "user_id string"))
    assert insert_if_absent(batch, stored_after, "user_id", "seq").count() == 0
