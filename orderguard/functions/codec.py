"""Order messages: JSON in, JSON out, and the alert document.

All three stay inside the JVM (``from_json`` / ``to_json``), so decoding a
message costs no Python round trip.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderguard.config import ALERT_COLOR, ALERT_TITLE_PREFIX, ID_MAX
from orderguard.functions.numbers import in_int32, parse_amount
from orderguard.functions.times import wall_clock
from orderguard.schemas import MESSAGE_JSON, MESSAGE_KEYS

# String fields of a message and their column length limit.
_BOUNDED_TEXT = ["order_id", "user_id", "product_id", "voucher_code", "country"]

DECODED_COLUMNS = [
    "msg_offset", "is_valid", "order_id", "user_id", "product_id", "quantity",
    "amount", "amount_text", "voucher_code", "country", "created_date",
    "reject_reason",
]


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def parsed_objects(payload: Column, fields: str) -> Column:
    """The payload's fields as the first element of an array, for :func:`is_whole`.

    The JSON reader stops after the first value, or at a closing bracket, and accepts
    single quotes.  So the payload is read as the content of an array, without single
    quotes and followed by a mark that no payload can foresee.
    """
    marked = F.concat(F.lit("["), payload, F.lit(',{"_end":"'), _mark(payload), F.lit('"}]'))
    return F.from_json(marked, f"array<struct<{fields}, _end string>>", {"allowSingleQuotes": "false"})


def _mark(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def is_whole(objects: Column, payload: Column) -> Column:
    """Whether parsed objects are one value and the mark: nothing else follows the value."""
    return _flag((F.size(objects) == 2) & (F.get(objects, F.lit(1))["_end"] == _mark(payload)))


def is_json_object(payload: Column) -> Column:
    """Whether a payload is exactly one JSON object."""
    whole = F.exists(F.array(parsed_objects(payload, "order_id string")), lambda objects: is_whole(objects, payload))
    return _flag(whole & F.json_object_keys(payload).isNotNull())


def decode_messages(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decode order messages into the eight typed order fields.

    ``raw`` holds ``msg_offset``, ``received_at`` and ``payload`` (UTF-8 JSON).
    A message is valid when its payload is a JSON object holding all eight
    keys (extra keys are ignored); ``order_id``, ``quantity``, ``amount`` and
    ``created_date`` are not null; ``quantity`` is a JSON integer; ``amount``
    is a JSON integer or text that is an integer once every ``Rp.`` and comma
    is removed; ``created_date`` is an ISO date or date-time (optionally with
    an offset, which is not applied); text fields fit 50 characters; and
    quantity and amount fit 32 bits.

    Invalid messages keep ``msg_offset``, ``received_at`` and ``payload`` and
    carry every broken rule in ``reject_reason``; their order fields are null.
    ``carry`` names further columns of ``raw`` to keep.
    The function is row-wise (no shuffle), so batch and stream share it.
    """
    # The payload is parsed once, and its amount and time are read once: all of them come out
    # of generators, so the validity filter cannot be pushed below them and re-parse the JSON
    # (or split it into one pruned parse per field), and no later use repeats them.
    parsed = F.inline_outer(F.array(F.struct(parsed_objects(F.col("payload"), MESSAGE_JSON).alias("_objects"))))
    whole = is_whole(F.col("_objects"), F.col("payload"))
    single = F.when(whole, F.slice("_objects", 1, 1))
    keys = F.when(whole, F.json_object_keys(F.col("payload")))
    read = F.inline_outer(F.array(F.struct(keys.alias("_keys"), parse_amount(F.col("amount")).alias("_amount"),
                                           wall_clock(F.col("created_date")).alias("_created"))))
    kept = ["msg_offset", "received_at", "payload", *carry]
    staged = (raw.select(*kept, parsed).select(*kept, "_objects", F.inline_outer(single))
              .select("*", read).drop("_objects"))
    k = F.col("_keys")
    amount_text, amount, created = F.col("amount"), F.col("_amount"), F.col("_created")

    def field(name: str) -> Column:
        return F.col(name)

    def present(key: str) -> Column:
        return _flag(F.array_contains(k, key))

    checks: list[tuple[Column, str]] = [
        (F.col("payload").isNull(), "payload is null"),
        (F.col("payload").isNotNull() & k.isNull(), "payload is not a JSON object"),
    ]
    for key in MESSAGE_KEYS:
        checks.append((k.isNotNull() & ~present(key), f"missing key {key}"))
    for key in ("order_id", "amount", "created_date"):
        checks.append((present(key) & field(key).isNull(), f"{key} is null"))
    checks += [
        (present("quantity") & field("quantity").isNull(),
         "quantity is null or not a 32-bit JSON integer"),
        (amount_text.isNotNull() & amount.isNull(), "amount is not an integer"),
        (amount.isNotNull() & ~in_int32(amount), "amount outside 32-bit range"),
        (field("created_date").isNotNull() & created.isNull(),
         "created_date is not a valid ISO date-time"),
    ]
    for key in _BOUNDED_TEXT:
        checks.append((F.length(field(key)) > ID_MAX, f"{key} longer than {ID_MAX} characters"))

    # Most messages are valid, and a few tests tell: none of the checks above holds exactly if
    # all of these do.  The list of reasons is only assembled for invalid messages.
    tests = [*[F.array_contains(k, key) for key in MESSAGE_KEYS], field("order_id").isNotNull(), field("quantity").isNotNull(),
             in_int32(amount), created.isNotNull(), *[field(key).isNull() | (F.length(field(key)) <= ID_MAX) for key in _BOUNDED_TEXT]]
    valid = _flag(reduce(Column.__and__, tests))
    reasons = F.array_compact(F.array(*[F.when(_flag(c), F.lit(r)) for c, r in checks]))

    def keep(c: Column) -> Column:
        return F.when(F.col("is_valid"), c)

    # Validity also comes out of a generator, so a filter on it is evaluated
    # once instead of being inlined (checks and all) below the projection.
    flagged = staged.select("*", F.inline_outer(F.array(F.struct(valid.alias("is_valid")))))
    return flagged.select(
        "msg_offset", "received_at", "payload", "is_valid",
        keep(field("order_id")).alias("order_id"),
        keep(field("user_id")).alias("user_id"),
        keep(field("product_id")).alias("product_id"),
        keep(field("quantity")).alias("quantity"),
        keep(amount.cast("int")).alias("amount"),
        keep(amount_text).alias("amount_text"),
        keep(field("voucher_code")).alias("voucher_code"),
        keep(field("country")).alias("country"),
        keep(created).alias("created_date"),
        F.when(~F.col("is_valid"), F.array_join(reasons, "; ")).alias("reject_reason"),
        *carry,
    )


def rejection_codes(payload: Column) -> Column:
    """Why a rejected message is invalid, as fixed codes that reports can count.

    ``not_an_object``, or ``<key>:<problem>`` for every faulty key in message order.  The
    problem is the first that applies of ``missing``, ``null``, ``malformed``, ``too_long``
    and ``out_of_range``.  A valid message has no code.  The payload is parsed once more,
    into typed values that tell a quoted number from a number, so this is for rejected
    messages only.
    """
    def codes(read: Column) -> Column:
        value, text = read["variants"], read["texts"]
        quoted = lambda key: F.coalesce(F.schema_of_variant(value[key]) == "STRING", F.lit(False))
        amount = F.replace(F.replace(text["amount"], F.lit("Rp."), F.lit("")), F.lit(","), F.lit(""))
        whole = {"quantity": (text["quantity"], ~quoted("quantity") & text["quantity"].rlike(r"^-?[0-9]+\z")),
                 "amount": (amount, amount.rlike(r"^[+-]?[0-9]+\z"))}
        found = []
        for key in MESSAGE_KEYS:
            problem = F.when(~F.array_contains(read["keys"], key), "missing")
            if key in ("order_id", "quantity", "amount", "created_date"):
                problem = problem.when(text[key].isNull(), "null")
            if key in whole:
                number, is_whole_number = whole[key]
                problem = problem.when(~is_whole_number, "malformed").when(~_flag(in_int32(number.try_cast("bigint"))), "out_of_range")
            elif key == "created_date":
                problem = problem.when(wall_clock(text[key]).isNull(), "malformed")
            else:
                problem = problem.when(F.length(text[key]) > ID_MAX, "too_long")
            found.append(F.concat(F.lit(f"{key}:"), problem))
        return F.array_compact(F.array(*found))

    texts = ", ".join(f"{key} string" for key in MESSAGE_KEYS)
    read = F.struct(F.json_object_keys(payload).alias("keys"), F.from_json(payload, texts).alias("texts"),
                    F.from_json(payload, "quantity variant").alias("variants"))
    return F.when(is_json_object(payload), F.get(F.transform(F.array(read), codes), F.lit(0))).otherwise(F.array(F.lit("not_an_object")))


_JSON_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"


def message_field_text(payload: Column, field: str) -> Column:
    """A message field's text: the JSON string value, or the number's JSON text.

    Only the message's own field counts, not one of a nested object.  Spark's JSON
    reader re-prints fractional numbers through a double (``50918889.0`` becomes
    ``5.0918889E7``), so of the numbers written after ``"field":`` the one that
    prints alike is taken as written.
    """
    parsed = F.from_json(payload, f"{field} string")[field]
    written = F.regexp_extract_all(payload, F.lit(rf'"{field}"\s*:\s*{_JSON_NUMBER}\s*[,}}]'), F.lit(1))
    same = F.filter(written, lambda w: w.try_cast("double").cast("string") == parsed)
    return F.when(parsed.rlike("[.eE]"), F.coalesce(F.try_element_at(same, F.lit(-1)), parsed)).otherwise(parsed)


def message_string(payload: Column, field: str) -> Column:
    """A message field's text if it is a JSON string, else null."""
    value = F.from_json(payload, f"{field} variant")[field]
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def encode_orders(orders: DataFrame) -> DataFrame:
    """Orders as order messages: ``order_id`` and a JSON ``value``.

    All eight keys are written, nulls included (the default would drop them
    and the decoder would then reject the message); quantity and amount are
    JSON integers and the time is ``yyyy-MM-dd'T'HH:mm:ss`` without zone.
    """
    body = F.struct(
        F.col("order_id"), F.col("user_id"), F.col("product_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("amount").cast("bigint").alias("amount"),
        F.col("voucher_code"), F.col("country"),
        F.date_format(F.col("created_date"), "yyyy-MM-dd'T'HH:mm:ss").alias("created_date"),
    )
    return orders.select(
        "order_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value")
    )


def alert_payload(order_id: Column, user_id: Column, amount_text: Column,
                  reasons_text: Column) -> Column:
    """The alert document of one fraudulent message, as JSON text.

    One embed titled ``FRAUD DETECTED: <order_id>`` with three fields: User and
    Amount (both inline; a null user stays a JSON null) and Reason, which has
    no ``inline`` key.
    """
    def entry(name: str, value: Column, inline: bool | None) -> Column:
        return F.struct(F.lit(inline).cast("boolean").alias("inline"), F.lit(name).alias("name"), value.alias("value"))

    embed = F.struct(
        F.concat(F.lit(ALERT_TITLE_PREFIX), order_id).alias("title"),
        F.lit(ALERT_COLOR).alias("color"),
        F.array(entry("User", user_id, True), entry("Amount", amount_text, True), entry("Reason", reasons_text, None)).alias("fields"),
    )
    document = F.to_json(F.struct(F.array(embed).alias("embeds")), {"ignoreNullFields": "false"})
    # The writer keeps all nulls or none.  Quotes inside a value are escaped, so only a key matches.
    return F.replace(document, F.lit('"inline":null,'), F.lit(""))
