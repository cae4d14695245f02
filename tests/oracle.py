"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLE_NAMES = ["order_messages", "shop_orders", "shop_users", "shop_products",
               "shop_vouchers", "user_feed", "product_feed", "voucher_feed", "landed_messages", "late_vouchers"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if hasattr(v, "__int__") and not isinstance(v, (bool, int)):
        return int(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> str:
    """An empty string when both sides hold the same rows, else a report."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    a = normalized([tuple(r[i] for i in keep) for r in s_rows])
    b = normalized([tuple(r[i] for i in keep) for r in d_rows])
    if a == b:
        return ""
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return (f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in "
            f"DuckDB (of {len(s_rows)}/{len(d_rows)}):\n spark: {only_s}\n duckdb: {only_d}")
