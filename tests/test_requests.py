"""Request parsing, validation, rounding and the bulk valid-prefix rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpulse.functions.requests import round_price

RECEIVED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def bodies(spark, items):
    rows = [(i, RECEIVED, route, body) for i, (route, body) in enumerate(items)]
    return spark.createDataFrame(rows, "body_id long, received_at timestamp, route string, body string")


def obj(state='"ADD"', price="1.5", qty="2", item=100):
    return f'{{"itemId":{item},"itemName":"x","quantity":{qty},"price":{price},"requestState":{state}}}'


@pytest.mark.parametrize("value,expected", [
    (0.005, "0.01"), (0.125, "0.12"), (0.375, "0.38"), (1.015, "1.01"), (2.665, "2.67"), (2.675, "2.67"),
    (-2.675, "-2.67"), (1e20, None), (float("nan"), None), (float("inf"), None),
])
def test_round_price_half_even_on_binary_value(spark, value, expected):
    got = spark.createDataFrame([(value,)], "p double").select(round_price(F.col("p")).cast("string")).first()[0]
    assert got == expected
