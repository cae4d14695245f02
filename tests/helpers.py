"""Building small order-message frames for tests."""

from __future__ import annotations

import datetime as dt
import json

from orderguard.schemas import MESSAGES

BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
_MISSING = object()


def message(order_id="1", user_id="U1", product_id="P1", quantity=1, amount=100000,
            voucher_code=None, country="ID", created_date="2025-01-01T12:00:00",
            **extra) -> str:
    body = {"order_id": order_id, "user_id": user_id, "product_id": product_id,
            "quantity": quantity, "amount": amount, "voucher_code": voucher_code,
            "country": country, "created_date": created_date}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not _MISSING})


def messages_frame(spark, payloads, start=0):
    rows = [(start + i, BASE + dt.timedelta(minutes=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGES)


MISSING = _MISSING
