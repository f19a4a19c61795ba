"""Streaming request ingest: validate bodies as they arrive, publish in order.

Within a log partition, offsets ascend with ``(txn_time, body_id, position)``.  Bodies
arrive in ``received_at`` order, but the elements of a bulk body are stamped one second
apart after it, so some wait in the stream's state until their time has come.  A *tick*,
a row with a time and no body, lets time pass while no requests arrive; :func:`tick`
writes one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockpulse.functions.wire import key_to_bytes
from stockpulse.plans.ingest import DEFAULT_LOG_PARTITIONS, TXN_OUT
from stockpulse.schemas import PRICE, TRANSACTION_SCHEMA
from stockpulse.sources import logs
from stockpulse.sources import requests as R
from stockpulse.sources import wire as Wire
from stockpulse.streaming import stateful as S
from stockpulse.streaming.ledger_stream import run_query

BODIES_SCHEMA = T.StructType(
    [
        T.StructField("body_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TICK = "tick"

REQUEST = T.StructType(
    [
        T.StructField("body_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("route", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", PRICE),
        T.StructField("request", T.StringType()),
        T.StructField("txn_us", T.LongType()),
    ]
)

PUBLISHED = T.StructType([*REQUEST.fields, T.StructField("partition", T.IntegerType()), T.StructField("seq", T.LongType())])


def bodies_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
    return (
        spark.readStream.schema(BODIES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def tick(spark: SparkSession, source_dir: str, time) -> None:
    """Tell the stream over ``source_dir`` that no request before ``time`` will come."""
    spark.createDataFrame([(None, time, TICK, None)], BODIES_SCHEMA).coalesce(1).write.mode("append").parquet(source_dir)


def published_requests(bodies: DataFrame, partitions: int = DEFAULT_LOG_PARTITIONS) -> DataFrame:
    """Every request of a stream of bodies: published ones with ``partition`` and ``seq``.

    The others have an ``error``, or follow a refused element of their body and are not
    sent; their ``partition`` is null.
    """
    elements = R.request_elements(bodies)
    is_tick = F.coalesce(F.col("route") == TICK, F.lit(False))
    sent = F.coalesce(F.col("position").isNotNull() & R.is_sent_prefix(), F.lit(False))
    home = logs.partition_of(F.col("item_id"), partitions)
    aside = -1 - F.pmod(F.xxhash64("body_id", "position"), F.lit(S.LANES)).cast("int")
    lanes = F.when(is_tick, F.sequence(F.lit(0), F.lit(partitions - 1))).otherwise(F.array(F.when(sent, home).otherwise(aside)))
    rows = elements.select(
        "body_id", "position", "route", "error", "item_id", "item_name", "quantity",
        F.col("price_rounded").alias("price"), "request",
        F.unix_micros(R.stamped_time()).alias("txn_us"),
        F.unix_micros("received_at").alias("arrived_us"),
        is_tick.alias("tick"),
        F.explode(lanes).alias("lane"),
    )
    return S.numbered_requests(rows, REQUEST, PUBLISHED)


def as_log_records(requests: DataFrame) -> DataFrame:
    """Requests as transactions with their place in the log and their wire record.

    ``outcome`` is ``published``, ``refused`` or ``not_sent``; only published ones have a
    place and a record.
    """
    published = F.col("seq").isNotNull()
    txn = requests.select(
        "body_id", "position", F.col("item_id").alias("key"), "item_id", "item_name", "quantity", "price",
        F.lit(None).cast("int").alias("txn_count"), F.timestamp_micros("txn_us").alias("txn_time"),
        F.lit("CREATED").alias("state"), "request", "partition", "seq", "route", "error",
    )
    return txn.select(
        "*",
        F.when(published, key_to_bytes(F.col("key"))).alias("key_bytes"),
        F.when(published, Wire.to_value(Wire.transaction_json())).alias("value"),
        F.when(published, "published").when(F.col("error").isNotNull(), "refused").otherwise("not_sent").alias("outcome"),
    )


def start_request_stream(stream: DataFrame, checkpoint_dir: str, out_dir: str, *,
                         partitions: int = DEFAULT_LOG_PARTITIONS, every: str | None = None) -> StreamingQuery:
    """Publish accepted requests and write the others with their error.

    All go to the folder ``requests``, through Spark's file sink: readers, other streams
    included, see a micro-batch's rows at once or not at all.
    """
    requests = as_log_records(published_requests(stream, partitions))
    with S.state_store(stream.sparkSession, checkpoint_dir):
        return run_query(requests.writeStream.format("parquet").partitionBy("outcome")
                         .option("path", f"{out_dir.rstrip('/')}/requests"), checkpoint_dir, every)


def _requests(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    fields = [T.StructField("body_id", T.LongType()), T.StructField("position", T.IntegerType()), *TRANSACTION_SCHEMA.fields,
              T.StructField("route", T.StringType()), T.StructField("error", T.StringType()),
              T.StructField("value", T.BinaryType()), T.StructField("outcome", T.StringType())]
    requests = spark.read.schema(T.StructType(fields)).parquet(f"{out_dir.rstrip('/')}/requests")
    return requests.filter(F.col("outcome") == outcome)


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published transactions with their partition and seq."""
    return _requests(spark, out_dir, "published").select(*TXN_OUT, "partition", "seq")


def refused(spark: SparkSession, out_dir: str) -> DataFrame:
    """Refused elements, and bodies without any, with their error."""
    return _requests(spark, out_dir, "refused").select("body_id", "route", "position", "error")
