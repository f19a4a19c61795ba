"""Keyed record logs stored as folders of Parquet files.

A log record has the columns a Kafka topic exposes: ``partition``, ``offset``,
``key`` (bytes), ``value`` (bytes) and ``log_time``.  With the Kafka connector
on the classpath, ``read_kafka`` reads a topic with the same columns; any other
source of that shape works with every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.wire import key_from_bytes
from stockpulse.sources.sinks import path_exists, write_batch


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A Kafka topic from its earliest offset, in the log-record columns."""
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select("partition", "offset", "key", "value", F.col("timestamp").alias("log_time"))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A Kafka topic as a stream from its earliest offset, in the log-record columns."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select("partition", "offset", "key", "value", F.col("timestamp").alias("log_time"))


def in_send_order(records: DataFrame) -> DataFrame:
    """``key``, ``value`` and ``partition`` of records as a broker should receive them.

    One task sends each partition's records, in the order of ``seq``; the broker gives out
    offsets as they arrive.  Records without a partition go where their key leads.
    """
    ordered = records.repartition("partition").sortWithinPartitions("partition", "seq")
    return ordered.select("key", "value", "partition")


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Append ``key``/``value`` records to a Kafka topic, keeping ``partition`` and ``seq`` order.

    The topic needs at least as many partitions as the records name.
    """
    (
        in_send_order(records)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def kafka_sender(servers: str):
    """A function that sends the records of an output to the Kafka topic of its name."""
    return lambda topic, records: write_kafka(records, servers, topic)


def transaction_source(raw: DataFrame) -> DataFrame:
    """Records of a transaction topic, copies once, key decoded, value as text."""
    return raw.dropDuplicates(["partition", "offset"]).select(
        "partition",
        F.col("offset").alias("seq"),
        key_from_bytes(F.col("key")).alias("key"),
        F.col("value").cast("string").alias("value"),
        "log_time",
    )


def partition_of(key, partitions: int):
    """Topic partition of a key: stable hash of the key modulo the partition count."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def publish(records: DataFrame, log_dir: str, batch_id: str | int, order: list[str]) -> DataFrame:
    """Append records to a log folder with fresh offsets; return what was written.

    ``records`` carries ``partition``, ``key``, ``value`` and the ``order``
    columns.  Offsets ascend with ``order`` inside each partition: a global sort
    (range-partitioned, so no partition of the log lands on a single task) followed
    by ``monotonically_increasing_id``, which grows along the sorted output, above
    every offset the log already has.  The write is once per batch id, so a replay
    publishes nothing twice.
    """
    log = f"{log_dir.rstrip('/')}/log"
    highest = None
    if path_exists(records.sparkSession, log):
        earlier = records.sparkSession.read.schema("offset long, batch_id string").parquet(log)
        highest = earlier.filter(F.col("batch_id") != str(batch_id)).agg(F.max("offset")).first()[0]
    first = 0 if highest is None else highest + 1
    sorted_records = records.orderBy("partition", *order)
    with_offsets = sorted_records.withColumn("offset", F.monotonically_increasing_id() + first).withColumn(
        "log_time", F.current_timestamp()
    )
    return write_batch(with_offsets, log_dir, "log", batch_id)
