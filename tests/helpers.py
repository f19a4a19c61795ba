"""Builders of small transaction frames for the tests."""

from __future__ import annotations

import datetime as dt

from stockpulse.schemas import TRANSACTION_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T0_US = int(T0.timestamp()) * 10**6


def at(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


def txn_rows(specs, partition=0, start_seq=0, name="item", price=None):
    """specs: (key, request, quantity, time_s[, state]) in arrival order."""
    rows = []
    for i, s in enumerate(specs):
        key, request, qty, t = s[:4]
        state = s[4] if len(s) > 4 else "CREATED"
        rows.append((key, partition, start_seq + i, key, f"{name}-{key}", qty, price, None, at(t), state, request))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def model_records(rows):
    out = []
    for key, partition, seq, _item, _name, qty, _price, _cnt, t, state, request in rows:
        us = None if t is None else int(t.timestamp() * 10**6)
        out.append(dict(key=key, partition=partition, seq=seq, quantity=qty, request=request, state=state, txn_time=us))
    return out


def bursts(item, spec):
    """'+n' is an ADD and '-n' a SHIPPING; returns (request, quantity) pairs."""
    out = []
    for tok in spec.split():
        out.append(("ADD" if tok[0] == "+" else "SHIPPING", int(tok[1:])))
    return out
