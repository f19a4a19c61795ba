"""Stateful steps of a stream take and give packs of records, not single rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from stockpulse.streaming import stateful


class Value:
    """A state variable of one key."""

    def __init__(self, value=None):
        self.value = value

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    put = update


def test_a_log_partition_passes_in_shares(spark, monkeypatch):
    keys = []

    def with_state(df, by, step, schema):
        keys.append(df.select(*by).distinct().count())
        return df.select("records")

    monkeypatch.setattr(stateful, "with_state", with_state)
    topic = spark.range(1600).selectExpr("0 AS partition", "100 * id AS offset")
    assert stateful.new_records(topic, ["partition"]).exceptAll(topic).count() == 0
    assert keys == [stateful.SHARES]


class Entries:
    """A map state variable of one key, which counts the calls."""

    def __init__(self):
        self.held, self.calls = {}, 0

    def getValue(self, key):
        self.calls += 1
        return self.held.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self.held[key] = value

    def removeKey(self, key):
        self.calls += 1
        del self.held[key]

    def iterator(self):
        return iter(list(self.held.items()))
