"""Schemas of the operational tables, feeds, order messages and warehouse."""

from __future__ import annotations

USERS = "user_id string, name string, email string, created_date timestamp_ntz"
PRODUCTS = (
    "product_id string, product_name string, category string, price int, "
    "created_date timestamp_ntz"
)
VOUCHERS = (
    "voucher_code string, voucher_name string, discount_type string, "
    "discount_value int, valid_until date, created_date timestamp_ntz"
)
ORDERS = (
    "order_id string, user_id string, product_id string, quantity int, amount int, "
    "voucher_code string, country string, created_date timestamp_ntz, status string"
)
ORDER_COLUMNS = [
    "order_id", "user_id", "product_id", "quantity", "amount",
    "voucher_code", "country", "created_date", "status",
]

MESSAGES = "msg_offset bigint, received_at timestamp, payload string"

USER_FEED = (
    "seq bigint, batch_at timestamp_ntz, user_id string, name string, email string, "
    "created_date string"
)
PRODUCT_FEED = (
    "seq bigint, batch_at timestamp_ntz, product_id string, product_name string, "
    "category string, price bigint, created_date string"
)
VOUCHER_FEED = (
    "seq bigint, batch_at timestamp_ntz, voucher_code string, voucher_name string, "
    "discount_type string, discount_value bigint, valid_until date"
)

# The eight keys every order message must hold, in message order.
MESSAGE_KEYS = [
    "order_id", "user_id", "product_id", "quantity", "amount",
    "voucher_code", "country", "created_date",
]
# How a message is read: quantity must be a JSON integer, amount stays text so
# that rupiah strings decode, everything else is text.
MESSAGE_JSON = (
    "order_id string, user_id string, product_id string, quantity int, amount string, "
    "voucher_code string, country string, created_date string"
)

WAREHOUSE_ORDERS = (
    "order_id string, user_id string, product_id string, quantity bigint, amount bigint, "
    "voucher_code string, country string, created_date timestamp, status string, "
    "created_day date"
)
WAREHOUSE_USERS = (
    "user_id string, name string, email string, created_date timestamp, created_day date"
)
WAREHOUSE_PRODUCTS = (
    "product_id string, product_name string, category string, price bigint, "
    "created_date timestamp, created_day date"
)
WAREHOUSE_VOUCHERS = (
    "voucher_code string, voucher_name string, discount_type string, "
    "discount_value bigint, valid_until timestamp, created_date timestamp, "
    "created_day date"
)

TABLES = {
    "shop_users": USERS,
    "shop_products": PRODUCTS,
    "shop_vouchers": VOUCHERS,
    "late_vouchers": VOUCHERS,
    "shop_orders": ORDERS,
    "order_messages": MESSAGES,
    "user_feed": USER_FEED,
    "product_feed": PRODUCT_FEED,
    "voucher_feed": VOUCHER_FEED,
}
WAREHOUSE = {
    "orders": WAREHOUSE_ORDERS,
    "users": WAREHOUSE_USERS,
    "products": WAREHOUSE_PRODUCTS,
    "vouchers": WAREHOUSE_VOUCHERS,
}
