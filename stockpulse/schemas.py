"""Record schemas shared by every job.

Wire names are camelCase JSON fields; table columns are snake_case.  Every field
is nullable, as on the wire.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)

# The transaction record as carried inside an inventory update.
TXN_STRUCT = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", PRICE),
        T.StructField("txn_count", T.IntegerType()),
        T.StructField("txn_time", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("request", T.StringType()),
    ]
)

TXN_FIELDS = [f.name for f in TXN_STRUCT.fields]

# A typed transaction log row: record coordinates plus the transaction.
TRANSACTION_COLUMNS = ["key", "partition", "seq"] + TXN_FIELDS

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
    + TXN_STRUCT.fields
)

LEDGER_COLUMNS = TRANSACTION_COLUMNS + ["stock_after"]

CHANGELOG_COLUMNS = [
    "key",
    "partition",
    "seq",
    "item_id",
    "item_name",
    "quantity",
    "price",
    "last_update",
    "latest_transaction",
    "event_time",
]

CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", PRICE),
        T.StructField("last_update", T.TimestampType()),
        T.StructField("latest_transaction", TXN_STRUCT),
        T.StructField("event_time", T.TimestampType()),
    ]
)

CURRENT_INVENTORY_COLUMNS = [
    "key",
    "item_id",
    "item_name",
    "quantity",
    "price",
    "last_update",
    "latest_transaction",
    "seq",
]

ALERT_COLUMNS = ["item_id", "window_start", "window_end", "rejected_count", "message"]

# Request types and transaction states (exact enum names on the wire).
REQUEST_TYPES = ("ADD", "SHIPPING")
STATES = ("CREATED", "APPROVED", "REJECTED")

# Wire form of a request body element.
REQUEST_JSON = T.StructType(
    [
        T.StructField("itemId", T.LongType()),
        T.StructField("itemName", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("requestState", T.StringType()),
    ]
)

SNAPSHOT_COLUMNS = [
    "item_id",
    "partition",
    "committed_seq",
    "item_name",
    "quantity",
    "price",
    "last_update",
    "latest_transaction",
]
