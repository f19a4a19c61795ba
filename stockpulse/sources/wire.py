"""Wire records (8-byte key, UTF-8 JSON value) to typed tables and back.

Decoding is total: every record either decodes or gets a quarantine ``reason``;
nothing throws.  All checks are column expressions on the record's own row, so
decoding never shuffles except to drop repeated ``(partition, offset)`` copies.

Field rules of a transaction value (``itemId, itemName, quantity, price, count,
time, state, transactionRequest``; unknown fields ignored):

* a missing ``price`` is 0.00 and a missing ``state`` is CREATED, while explicit
  nulls stay null; other missing fields are null;
* ``quantity`` may be a number or a digit string; a fraction is truncated toward
  zero;
* ``state`` and ``transactionRequest`` must be exact enum names;
* ``time`` is wire time text or an integer of epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.wire import (
    key_from_bytes,
    key_to_bytes,
    time_from_millis,
    time_from_text,
    time_to_text,
)
from stockpulse.schemas import PRICE, REQUEST_TYPES, STATES, TXN_STRUCT

_TXN_TEXT = (
    "itemId string, itemName string, quantity string, price string, count string, "
    "time string, state string, transactionRequest string"
)
_INV_TEXT = (
    "itemId string, itemName string, quantity string, price string, lastUpdate string, "
    "latestTransaction string"
)
_ALERT_TEXT = "itemId string, rejectedTransactionCount string, message string"


def _has(keys: Column, name: str) -> Column:
    return F.array_contains(keys, name)


def _long(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long"))


def _whole(text: Column) -> Column:
    """A count given as a number or numeric string; fractions truncate toward zero."""
    whole = F.regexp_replace(text, r"^(-?[0-9]+)\.[0-9]+$", "$1")
    return whole.try_cast("decimal(38,6)").try_cast("long")


def _bad(text: Column, parsed: Column) -> Column:
    return text.isNotNull() & parsed.isNull()


def _millis(json_text: Column, field: str, value: Column) -> Column:
    """The field as epoch millis when the JSON holds it as a bare integer.

    The parse that yields ``value`` reads numbers and strings alike as text; only
    for values all of digits is the field's own type looked up.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(json_text), f"$.{field}", "variant"))
    return F.when(value.rlike(r"^-?[0-9]+$"), F.when(kind != "STRING", value.try_cast("long")))


def parse_transaction(df: DataFrame, text: str, out: str, clock: str = "12h",
                      near: Column | None = None) -> DataFrame:
    """Add struct ``out``: the transaction fields of JSON column ``text`` plus ``reason``.

    The JSON is parsed once into helper columns (a projection of its own, which
    the optimizer keeps separate because the parse is not cheap), and every
    field is then derived from those columns.
    """
    p, k, ms = f"{out}_p", f"{out}_k", f"{out}_ms"
    df = df.select(
        "*",
        F.from_json(F.col(text), _TXN_TEXT).alias(p),
        F.json_object_keys(F.col(text)).alias(k),
    )
    df = df.withColumn(ms, _millis(F.col(text), "time", F.col(p)["time"]))
    pc, keys = F.col(p), F.col(k)
    # Typed fields first, as columns of their own, so each is computed once ...
    typed = {
        "item_id": _long(pc["itemId"]),
        "quantity": _whole(pc["quantity"]),
        "price_val": pc["price"].try_cast(PRICE),
        "txn_count": _long(pc["count"]).try_cast("int"),
        "txn_time": F.coalesce(time_from_millis(F.col(ms)), time_from_text(pc["time"], clock, near)),
        "state": F.when(~_has(keys, "state"), F.lit("CREATED")).otherwise(pc["state"]),
    }
    df = df.select("*", *[e.alias(f"{out}_{n}") for n, e in typed.items()])
    c = {n: F.col(f"{out}_{n}") for n in typed}
    request = pc["transactionRequest"]
    # ... then the verdict on the record, which reads those columns.
    reason = (
        F.when(keys.isNull(), F.lit("malformed_json"))
        .when(_bad(pc["itemId"], c["item_id"]), F.lit("bad_item_id"))
        .when(_bad(pc["quantity"], c["quantity"]), F.lit("bad_quantity"))
        .when(_bad(pc["price"], c["price_val"]), F.lit("bad_price"))
        .when(_bad(pc["count"], c["txn_count"]), F.lit("bad_count"))
        .when(_bad(pc["time"], c["txn_time"]), F.lit("bad_time"))
        .when(c["state"].isNotNull() & ~c["state"].isin(*STATES), F.lit("bad_state"))
        .when(request.isNotNull() & ~request.isin(*REQUEST_TYPES), F.lit("bad_request"))
    )
    fields = F.struct(
        c["item_id"].alias("item_id"),
        pc["itemName"].alias("item_name"),
        c["quantity"].alias("quantity"),
        F.when(~_has(keys, "price"), F.lit(0).cast(PRICE)).otherwise(c["price_val"]).alias("price"),
        c["txn_count"].alias("txn_count"),
        c["txn_time"].alias("txn_time"),
        c["state"].alias("state"),
        request.alias("request"),
        reason.alias("reason"),
    )
    return df.withColumn(out, fields).drop(p, k, ms, *[f"{out}_{n}" for n in typed])


def spread(df: DataFrame) -> DataFrame:
    """Deal records out evenly before CPU-heavy decoding, however few files hold them."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _record_reason(raw_key: Column, value_text: Column) -> Column:
    return F.when(raw_key.isNotNull() & (F.octet_length(raw_key) != 8), F.lit("bad_key")).when(
        value_text.isNull(), F.lit("null_value")
    )


def dedupe_records(raw: DataFrame, cols: list[str]) -> DataFrame:
    """Repeated records (same coordinates) are identical copies: keep one."""
    return raw.dropDuplicates(cols)


def decode_transactions(raw: DataFrame, clock: str = "12h", near: str | None = None) -> DataFrame:
    """Raw transaction records to typed rows with ``reason`` (null = decoded).

    Input columns ``partition, offset, key, value`` (copies already dropped).
    Output: ``partition, seq, key``, the transaction fields and ``reason``.
    ``clock`` selects the time text form, and ``near`` names a time column that tells
    the half of the day (see ``functions.wire``).
    """
    d = raw.select(
        "partition",
        F.col("offset").alias("seq"),
        F.col("key").alias("_raw_key"),
        F.col("value").cast("string").alias("_text"),
        *_near_column(near),
    )
    d = parse_transaction(d, "_text", "_t", clock, near and F.col("_near"))
    return d.select(
        "partition",
        "seq",
        key_from_bytes(F.col("_raw_key")).alias("key"),
        *[F.col(f"_t.{f}") for f in TXN_STRUCT.fieldNames()],
        F.coalesce(_record_reason(F.col("_raw_key"), F.col("_text")), F.col("_t.reason")).alias("reason"),
    )


def _near_column(near: str | None) -> list[Column]:
    return [F.col(near).alias("_near")] if near else []


def decoded(d: DataFrame) -> DataFrame:
    return d.filter(F.col("reason").isNull()).drop("reason")


def quarantined(d: DataFrame) -> DataFrame:
    return d.filter(F.col("reason").isNotNull())


def decode_inventory_updates(raw: DataFrame, clock: str = "12h", near: str | None = None) -> DataFrame:
    """Raw inventory-topic records to typed inventory updates with ``reason``."""
    d = raw.select(
        "partition",
        "offset",
        F.col("key").alias("_raw_key"),
        F.col("value").cast("string").alias("_text"),
        *_near_column(near),
    )
    near = near and F.col("_near")
    d = d.select(
        "*",
        F.from_json(F.col("_text"), _INV_TEXT).alias("_p"),
        F.json_object_keys(F.col("_text")).alias("_k"),
    )
    d = d.withColumn("_ms", _millis(F.col("_text"), "lastUpdate", F.col("_p.lastUpdate")))
    d = parse_transaction(d.withColumn("_nested", F.col("_p.latestTransaction")), "_nested", "_n", clock, near)
    p, keys = F.col("_p"), F.col("_k")
    d = d.select(
        "*",
        _long(p["itemId"]).alias("_item_id"),
        _whole(p["quantity"]).alias("_qty"),
        p["price"].try_cast(PRICE).alias("_price"),
        F.coalesce(time_from_millis(F.col("_ms")), time_from_text(p["lastUpdate"], clock, near)).alias("_last_update"),
    )
    item_id, qty, price_val, last_update = (F.col(c) for c in ("_item_id", "_qty", "_price", "_last_update"))
    bad_time = _bad(p["lastUpdate"], last_update)

    def default(name, value, fallback):
        return F.when(~_has(keys, name), fallback).otherwise(value)

    reason = (
        F.when(keys.isNull(), F.lit("malformed_json"))
        .when(_bad(p["itemId"], item_id), F.lit("bad_item_id"))
        .when(_bad(p["quantity"], qty), F.lit("bad_quantity"))
        .when(_bad(p["price"], price_val), F.lit("bad_price"))
        .when(bad_time, F.lit("bad_time"))
        .when(F.col("_nested").isNotNull(), F.concat(F.lit("latest_transaction:"), F.col("_n.reason")))
    )
    latest = F.when(
        F.col("_nested").isNotNull(),
        F.struct(*[F.col(f"_n.{f}").alias(f) for f in TXN_STRUCT.fieldNames()]),
    )
    return d.select(
        "partition",
        "offset",
        key_from_bytes(F.col("_raw_key")).alias("key"),
        default("itemId", item_id, F.lit(0).cast("long")).alias("item_id"),
        default("itemName", p["itemName"], F.lit("")).alias("item_name"),
        default("quantity", qty, F.lit(0).cast("long")).alias("quantity"),
        default("price", price_val, F.lit(0).cast(PRICE)).alias("price"),
        last_update.alias("last_update"),
        latest.alias("latest_transaction"),
        F.coalesce(_record_reason(F.col("_raw_key"), F.col("_text")), reason).alias("reason"),
    )


def decode_alerts(raw: DataFrame) -> DataFrame:
    """Raw alert-topic records to typed alerts with ``reason``."""
    d = raw.select(
        "partition",
        "offset",
        F.col("key").alias("_raw_key"),
        F.col("value").cast("string").alias("_text"),
    )
    d = d.select(
        "*",
        F.from_json(F.col("_text"), _ALERT_TEXT).alias("_p"),
        F.json_object_keys(F.col("_text")).alias("_k"),
    )
    p = F.col("_p")
    item_id = _long(p["itemId"])
    count = _whole(p["rejectedTransactionCount"])
    reason = (
        _record_reason(F.col("_raw_key"), F.col("_text"))
        .when(F.col("_k").isNull(), F.lit("malformed_json"))
        .when(_bad(p["itemId"], item_id), F.lit("bad_item_id"))
        .when(_bad(p["rejectedTransactionCount"], count), F.lit("bad_count"))
    )
    return d.select(
        "partition",
        "offset",
        key_from_bytes(F.col("_raw_key")).alias("key"),
        item_id.alias("item_id"),
        count.alias("rejected_count"),
        p["message"].alias("message"),
        reason.alias("reason"),
    )


# ---------------------------------------------------------------------------
# Encoding
# ---------------------------------------------------------------------------


def transaction_json(prefix: str = "", clock: str = "12h") -> Column:
    """A transaction as the wire JSON object (nulls written, wire time text)."""
    c = (lambda n: F.col(f"{prefix}{n}")) if prefix else F.col
    return F.struct(
        c("item_id").alias("itemId"),
        c("item_name").alias("itemName"),
        c("quantity").alias("quantity"),
        c("price").alias("price"),
        c("txn_count").alias("count"),
        time_to_text(c("txn_time"), clock).alias("time"),
        c("state").alias("state"),
        c("request").alias("transactionRequest"),
    )


_JSON_OPTS = {"ignoreNullFields": "false"}


def to_value(obj: Column) -> Column:
    return F.encode(F.to_json(obj, _JSON_OPTS), "UTF-8")


def encode_transactions(txn: DataFrame, clock: str = "12h", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed transactions to ``partition, seq, key`` (8 bytes) and ``value``.

    ``keep`` names typed columns to carry along.
    """
    return txn.select(
        "partition",
        "seq",
        key_to_bytes(F.col("key")).alias("key"),
        to_value(transaction_json(clock=clock)).alias("value"),
        *keep,
    )


def encode_inventory_updates(changelog: DataFrame, clock: str = "12h", keep: tuple[str, ...] = ()) -> DataFrame:
    """Inventory updates to wire records with the nested judged transaction."""
    latest = F.when(
        F.col("latest_transaction").isNotNull(), transaction_json("latest_transaction.", clock)
    )
    obj = F.struct(
        F.col("item_id").alias("itemId"),
        F.col("item_name").alias("itemName"),
        F.col("quantity").alias("quantity"),
        F.col("price").alias("price"),
        time_to_text(F.col("last_update"), clock).alias("lastUpdate"),
        latest.alias("latestTransaction"),
    )
    return changelog.select(
        "partition", "seq", key_to_bytes(F.col("key")).alias("key"), to_value(obj).alias("value"), *keep
    )


def encode_alerts(alerts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Alerts to wire records: no window bounds in the value.

    ``keep`` names typed columns to carry next to ``key`` and ``value``.
    """
    obj = F.struct(
        F.col("item_id").alias("itemId"),
        F.col("rejected_count").alias("rejectedTransactionCount"),
        F.col("message").alias("message"),
    )
    return alerts.select(*keep, key_to_bytes(F.col("item_id")).alias("key"), to_value(obj).alias("value"))
