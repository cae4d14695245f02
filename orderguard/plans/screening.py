"""Jobs over the landed order messages: decoding, rules, scoring, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.functions.codec import (
    DECODED_COLUMNS, decode_messages, is_json_object, message_field_text, message_string,
)
from orderguard.functions.numbers import clean_integer, parse_amount
from orderguard.functions.times import order_hour
from orderguard.operators import reports, rules
from orderguard.operators.classifier import (
    reviewed_orders, score_with_model, train_fraud_model,
)
from orderguard.operators.keyed import check_constraints, insert_if_absent
from orderguard.plans.inputs import decoded, raw_messages, tables, valid_messages
from orderguard.schemas import ORDER_COLUMNS, ORDERS
from orderguard.session import work_dir
from orderguard.sources.tables import AppendOnlyTable, table_path
from orderguard.streaming.consumer import alerts_of


QUARANTINE_COLUMNS = ["msg_offset", "received_at", "payload", "reject_reason"]


def quarantine_messages(spark: SparkSession, root: str, target: str) -> None:
    """Write every invalid distinct message, with its payload and reasons."""
    bad = decode_messages(raw_messages(spark, root)).where(~F.col("is_valid"))
    bad.select(*QUARANTINE_COLUMNS).distinct().write.mode("errorifexists").parquet(target)


def decoded_order_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct message decoded, or marked invalid with its reasons.

    The invalid ones are also written to a quarantine table (offset, receive
    time, payload, reasons) below a fresh folder of the checkpoint root.
    """
    quarantine_messages(spark, root, f"{work_dir(spark, 'quarantine')}/messages")
    return decoded(spark, root, DECODED_COLUMNS)


def _object_messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages whose payload is a JSON object."""
    raw = raw_messages(spark, root).distinct()
    return raw.where(is_json_object(F.col("payload")))


def message_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amount text of each message and its integer value (rupiah text read)."""
    text = message_field_text(F.col("payload"), "amount")
    out = _object_messages(spark, root).select("msg_offset", text.alias("amount_text"))
    return out.where(F.col("amount_text").isNotNull()).select(
        "msg_offset", "amount_text", parse_amount(F.col("amount_text")).alias("amount"))


def message_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hour of each message's order time as written (offset not applied)."""
    out = _object_messages(spark, root).select(
        "msg_offset", message_string(F.col("payload"), "created_date").alias("created_date_text"))
    return out.where(F.col("created_date_text").isNotNull()).select(
        "msg_offset", "created_date_text", order_hour(F.col("created_date_text")).alias("hour"))


def message_integers_for_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and amount cleaned as the warehouse load cleans integers."""
    q = message_field_text(F.col("payload"), "quantity")
    a = message_field_text(F.col("payload"), "amount")
    return _object_messages(spark, root).select(
        "msg_offset", clean_integer(q).alias("quantity"), clean_integer(a).alias("amount"))


def _flags(spark: SparkSession, root: str, fired, label=None) -> DataFrame:
    valid = valid_messages(spark, root)
    hour = F.hour(F.col("created_date"))
    cols = ["msg_offset", "order_id", fired(hour).alias("fired")]
    if label is not None:
        cols.append(F.when(fired(hour), label).alias("label"))
    return valid.select(*cols)


def foreign_location_flags(spark: SparkSession, root: str) -> DataFrame:
    return _flags(spark, root, lambda h: rules.rule_foreign_location(F.col("country")))


def night_quantity_flags(spark: SparkSession, root: str) -> DataFrame:
    return _flags(spark, root, lambda h: rules.rule_night_quantity(F.col("quantity"), h),
                  rules.night_quantity_label(F.col("quantity")))


def night_amount_flags(spark: SparkSession, root: str) -> DataFrame:
    return _flags(spark, root, lambda h: rules.rule_night_amount(F.col("amount"), h))


def voucher_abuse_flags(spark: SparkSession, root: str) -> DataFrame:
    return _flags(spark, root,
                  lambda h: rules.rule_voucher_abuse(F.col("voucher_code"), F.col("amount")))


def _scored(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    return rules.score_orders(valid_messages(spark, root, distinct=distinct))


def message_fraud_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the fired rules per message, in rule order."""
    return _scored(spark, root).select("msg_offset", "order_id", "reasons", "reasons_text")


def scored_messages(spark: SparkSession, root: str) -> DataFrame:
    """Batch verdict of every valid message: frauds or genuine, with reasons."""
    return _scored(spark, root).select("msg_offset", "order_id", "status", "reasons_text")


def prescreened_messages(spark: SparkSession, root: str) -> DataFrame:
    """The sender's FLAGGED / SENT mark of every valid message."""
    v = valid_messages(spark, root)
    return v.select("msg_offset", "order_id",
                    rules.prescreen(F.col("quantity"), F.col("amount"), F.col("country"))
                    .alias("prescreen"))


def rule_hits_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of the order's own clock: messages, threshold hits and frauds.

    Large quantities and amounts are counted at every hour, not only at
    night, so the night window and limits can be tuned from the distribution.
    One pass, decomposable counts.
    """
    scored = _scored(spark, root)
    cfg = rules.DEFAULT_RULES
    hour = F.hour(F.col("created_date"))
    return scored.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(rules.rule_foreign_location(F.col("country"))).alias("foreign"),
        F.count_if(F.col("quantity") > cfg.quantity_limit).alias("large_quantity"),
        F.count_if(F.col("amount") > cfg.amount_limit).alias("large_amount"),
        F.count_if(rules.rule_voucher_abuse(F.col("voucher_code"), F.col("amount")))
        .alias("voucher_abuse"),
        F.count_if(F.col("status") == F.lit("frauds")).alias("frauds"),
    )


def fraud_alert_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The alert document of every fraudulent valid message."""
    return alerts_of(_scored(spark, root)).select("msg_offset", "order_id", "payload")


def store_message_batch(spark: SparkSession, root: str) -> DataFrame:
    """Store the landed messages as one batch into the orders table.

    The table starts as the operational ``shop_orders``; an order is
    appended if its id is new and no valid message with the same id came
    earlier.  Returns the appended rows, read back from the table.
    """
    store = AppendOnlyTable(spark, ORDERS, [table_path(root, "shop_orders")],
                            f"{work_dir(spark, 'order-store')}/orders")
    # Copies of a message share their offset, so the first-per-id aggregation
    # removes them too; no separate de-duplication shuffle is needed.
    scored = _scored(spark, root, distinct=False).select(*ORDER_COLUMNS, "msg_offset")
    new_rows = insert_if_absent(scored, store.keys("order_id", except_batch=0),
                                "order_id", "msg_offset")
    valid, _ = check_constraints(new_rows, "orders")
    store.write_batch(valid, 0)
    return store.appended().where(F.col("batch") == "0").select(*ORDER_COLUMNS)


def quarantine_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct and quarantined messages per UTC day of receipt."""
    d = decoded(spark, root, ["msg_offset", "received_at", "is_valid"])
    return reports.quarantine_report(d)


def duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order ids sent in several valid messages or already stored."""
    d = decode_messages(raw_messages(spark, root)).where(F.col("is_valid"))
    valid = d.select(
        "msg_offset", "order_id", F.sha2(F.col("payload"), 256).alias("payload_digest")
    ).distinct()
    return reports.duplicate_order_report(valid, tables(spark, root, "shop_orders"))


def late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages whose order day precedes the day they were received."""
    return reports.late_order_report(valid_messages(spark, root))


def distinct_buyers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per country, from mergeable sketches."""
    return reports.approx_distinct_users(valid_messages(spark, root, ["country", "user_id"], distinct=False))


# --- reference SQL (DuckDB) over the same tables ---------------------------
# The decoding rules restated with DuckDB's JSON functions; each job's SQL
# below adds its own select to these common steps.

DECODED_MESSAGES_CTE = r"""
with distinct_messages as (
  select msg_offset, any_value(received_at) as received_at, any_value(payload) as payload
  from order_messages group by msg_offset
),
objects as (
  select *, coalesce(case when json_valid(payload) then json_type(payload) = 'OBJECT' end,
                     false) as is_object
  from distinct_messages
),
fields as (
  select msg_offset, received_at, payload, is_object,
    case when is_object then json_keys(payload) end as keys,
    case when is_object then json_extract_string(payload, '$.order_id') end as order_id,
    case when is_object then json_extract_string(payload, '$.user_id') end as user_id,
    case when is_object then json_extract_string(payload, '$.product_id') end as product_id,
    case when is_object then json_type(payload, '$.quantity') end as quantity_type,
    case when is_object then json_extract_string(payload, '$.quantity') end as quantity_text,
    case when is_object then json_type(payload, '$.amount') end as amount_type,
    case when is_object then json_extract_string(payload, '$.amount') end as amount_text,
    case when is_object then json_extract_string(payload, '$.voucher_code') end as voucher_code,
    case when is_object then json_extract_string(payload, '$.country') end as country,
    case when is_object then json_type(payload, '$.created_date') end as created_type,
    case when is_object then json_extract_string(payload, '$.created_date') end as created_text
  from objects
),
parsed as (
  select *,
    replace(replace(amount_text, 'Rp.', ''), ',', '') as amount_digits,
    regexp_extract(created_text,
      '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:[+-]([0-9]{2}):([0-9]{2}))?)?$',
      ['d', 't', 'oh', 'om']) as cd
  from fields
),
clocked as (
  select *,
    case when regexp_full_match(created_text,
      '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:[+-]([0-9]{2}):([0-9]{2}))?)?')
      and (cd.oh = '' or (try_cast(cd.oh as int) <= 23 and try_cast(cd.om as int) <= 59))
    then try_strptime(cd.d || ' ' || coalesce(nullif(cd.t, ''), '00:00:00'), '%Y-%m-%d %H:%M:%S')
    end as wall,
    case when regexp_full_match(amount_digits, '[+-]?[0-9]+')
      then try_cast(amount_digits as hugeint) end as amount_value
  from parsed
),
decoded as (
  select msg_offset, received_at, payload, is_object, quantity_type, amount_text,
    created_type, created_text, wall, amount_value,
    coalesce(is_object
      and list_has_all(keys, ['order_id', 'user_id', 'product_id', 'quantity', 'amount',
                              'voucher_code', 'country', 'created_date'])
      and order_id is not null
      and quantity_type in ('BIGINT', 'UBIGINT')
      and try_cast(quantity_text as hugeint) between -2147483648 and 2147483647
      and amount_value between -2147483648 and 2147483647
      and wall is not null
      and coalesce(length(order_id), 0) <= 50 and coalesce(length(user_id), 0) <= 50
      and coalesce(length(product_id), 0) <= 50 and coalesce(length(voucher_code), 0) <= 50
      and coalesce(length(country), 0) <= 50, false) as is_valid,
    order_id, user_id, product_id, try_cast(quantity_text as integer) as quantity,
    try_cast(amount_value as integer) as amount, voucher_code, country
  from clocked
),
valid as (
  select msg_offset, received_at, payload, order_id, user_id, product_id, quantity, amount,
    amount_text, voucher_code, country, wall as created_date, hour(wall) as hr
  from decoded where is_valid
),
scored as (
  select *,
    list_filter([
      case when country is distinct from 'ID' then 'Foreign Location' end,
      case when quantity > 100 and hr < 4 then 'High Qty (' || quantity || ') at Night' end,
      case when amount > 100000000 and hr < 4 then 'High Amount at Night' end,
      case when coalesce(voucher_code, '') <> '' and amount < 5000000 then 'Voucher Abuse' end
    ], lambda x: x is not null) as reasons
  from valid
),
verdicts as (
  select *, array_to_string(reasons, ', ') as reasons_text,
    case when len(reasons) > 0 then 'frauds' else 'genuine' end as status
  from scored
)
"""

FOREIGN_LOCATION_FLAGS_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id, country is distinct from 'ID' as fired from valid
"""

NIGHT_QUANTITY_FLAGS_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id, quantity > 100 and hr < 4 as fired,
  case when quantity > 100 and hr < 4 then 'High Qty (' || quantity || ') at Night' end as label
from valid
"""

NIGHT_AMOUNT_FLAGS_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id, amount > 100000000 and hr < 4 as fired from valid
"""

VOUCHER_ABUSE_FLAGS_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id, coalesce(voucher_code, '') <> '' and amount < 5000000 as fired
from valid
"""

MESSAGE_FRAUD_REASONS_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id, reasons, reasons_text from verdicts
"""

SCORED_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id, status, reasons_text from verdicts
"""

PRESCREENED_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id,
  case when quantity > 100 or amount > 100000000 or country is distinct from 'ID'
       then 'FLAGGED' else 'SENT' end as prescreen
from valid
"""

FRAUD_ALERT_PAYLOADS_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id,
  cast(json_object('embeds', json_array(json_object(
    'title', 'FRAUD DETECTED: ' || order_id, 'color', 15548997,
    'fields', json_array(
      json_object('name', 'User', 'value', user_id, 'inline', true),
      json_object('name', 'Amount', 'value', amount_text, 'inline', true),
      json_object('name', 'Reason', 'value', reasons_text))))) as varchar) as payload
from verdicts where status = 'frauds'
"""

MESSAGE_AMOUNTS_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, amount_text,
  case when regexp_full_match(amount_digits, '[+-]?[0-9]+')
       then try_cast(amount_digits as bigint) end as amount
from parsed where is_object and amount_text is not null
"""

MESSAGE_HOURS_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, created_text as created_date_text, hour(wall) as "hour"
from clocked where is_object and created_type = 'VARCHAR'
"""

MESSAGE_INTEGERS_FOR_WAREHOUSE_SQL = DECODED_MESSAGES_CTE + """
select msg_offset,
  coalesce(try_cast(trunc(try_cast(quantity_text as decimal(38, 18))) as bigint), 0) as quantity,
  coalesce(try_cast(trunc(try_cast(amount_text as decimal(38, 18))) as bigint), 0) as amount
from fields where is_object
"""

STORED_MESSAGE_BATCH_SQL = DECODED_MESSAGES_CTE + """
select order_id, user_id, product_id, quantity, amount, voucher_code, country,
  created_date, status
from verdicts v
where msg_offset = (select min(msg_offset) from valid w where w.order_id = v.order_id)
  and order_id not in (select order_id from shop_orders)
"""

QUARANTINE_BY_DAY_SQL = DECODED_MESSAGES_CTE + """
select cast(timezone('UTC', received_at) as date) as received_day,
  count(*) as messages, count(*) filter (where not is_valid) as quarantined
from decoded group by 1
"""

DUPLICATE_ORDERS_SQL = DECODED_MESSAGES_CTE + """
select v.order_id, count(*) as messages, count(distinct v.payload) as distinct_payloads,
  bool_or(s.order_id is not null) as in_store
from valid v left join shop_orders s on s.order_id = v.order_id
group by v.order_id
having count(*) >= 2 or bool_or(s.order_id is not null)
"""

LATE_ORDERS_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id,
  cast(date_diff('day', cast(created_date as date),
                 cast(timezone('UTC', received_at) as date)) as integer) as days_late
from valid
where cast(created_date as date) < cast(timezone('UTC', received_at) as date)
"""

DISTINCT_BUYERS_BY_COUNTRY_SQL = DECODED_MESSAGES_CTE + """
select country, count(distinct user_id) as users from valid group by country
"""

DECODED_ORDER_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
select d.msg_offset, d.is_valid, v.order_id, v.user_id, v.product_id, v.quantity, v.amount,
  v.amount_text, v.voucher_code, v.country, v.created_date,
  case when not d.is_valid then 'invalid' end as reject_reason
from decoded d left join valid v on v.msg_offset = d.msg_offset
"""

RULE_HITS_BY_HOUR_SQL = DECODED_MESSAGES_CTE + """
select hr as "hour", count(*) as messages,
  count(*) filter (where country is distinct from 'ID') as "foreign",
  count(*) filter (where quantity > 100) as large_quantity,
  count(*) filter (where amount > 100000000) as large_amount,
  count(*) filter (where coalesce(voucher_code, '') <> '' and amount < 5000000) as voucher_abuse,
  count(*) filter (where status = 'frauds') as frauds
from verdicts group by hr
"""
