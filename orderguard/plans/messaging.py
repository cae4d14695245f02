"""Jobs that turn stored orders back into order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderguard.functions.codec import encode_orders
from orderguard.plans.inputs import tables
from orderguard.session import work_dir
from orderguard.sources.messages import publish_orders


def encoded_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every stored order as an order message (order_id, JSON value)."""
    return encode_orders(tables(spark, root, "shop_orders"))


def published_orders(spark: SparkSession, root: str, fmt: str = "text",
                     options: dict | None = None) -> DataFrame:
    """Publish every stored order to the order topic.

    With ``fmt="kafka"`` (and ``kafka.bootstrap.servers`` in ``options``) the
    messages go to the ``orders`` topic; with a file format they land below a
    fresh folder, which is read back and returned.
    """
    messages = encoded_orders(spark, root)
    if fmt == "kafka":
        publish_orders(messages, "kafka", options)
        return messages
    path = work_dir(spark, "published-orders")
    publish_orders(messages, fmt, options, path=path)
    return spark.read.schema("value string").format(fmt).load(path)


# Reference SQL (DuckDB): every stored order as its message, nulls written out.
ENCODED_ORDERS_SQL = """
select order_id, cast(json_object(
  'order_id', order_id, 'user_id', user_id, 'product_id', product_id,
  'quantity', quantity, 'amount', amount, 'voucher_code', voucher_code,
  'country', country, 'created_date', strftime(created_date, '%Y-%m-%dT%H:%M:%S')) as varchar)
  as value
from shop_orders
"""
