"""A sequential model of the ledger and window rules, for brute-force checks.

It processes records one at a time, exactly as the rules read, and is only
meant for the small inputs the tests build.
"""

from __future__ import annotations

from collections import defaultdict

EPOCH_US = 0


def judge(records):
    """records: dicts with key, partition, seq, quantity, request, state, txn_time (micros or None).

    Returns judged rows (dict with state, stock_after, extracted_time, event_time)
    in (partition, seq) order, following the stock-ledger rules.
    """
    seen = set()
    uniq = []
    for r in sorted(records, key=lambda r: (r["partition"], r["seq"])):
        if (r["partition"], r["seq"]) in seen:
            continue
        seen.add((r["partition"], r["seq"]))
        uniq.append(r)
    ptime = {}
    timed = []
    for r in uniq:
        p = r["partition"]
        t = r["txn_time"] if r["txn_time"] is not None else ptime.get(p)
        if r["txn_time"] is not None:
            ptime[p] = max(ptime.get(p, r["txn_time"]), r["txn_time"])
        timed.append(dict(r, extracted_time=t))
    stock = defaultdict(int)
    tmax = {}
    out = []
    for r in sorted(timed, key=lambda r: (r["key"] is None, r["key"] or 0, r["seq"])):
        if r["key"] is None or r["extracted_time"] is None or r["extracted_time"] < EPOCH_US:
            continue
        if r["request"] == "SHIPPING" and r["quantity"] is None:
            continue
        k = r["key"]
        tmax[k] = max(tmax.get(k, r["extracted_time"]), r["extracted_time"])
        b = stock[k]
        q = r["quantity"]
        if r["request"] == "SHIPPING":
            state = "REJECTED" if b < q else "APPROVED"
            if state == "APPROVED":
                stock[k] = b - q
        elif r["request"] == "ADD":
            stock[k] = b + (q or 0)
            state = "APPROVED"
        else:
            state = r["state"]
        out.append(dict(r, state=state, stock_after=stock[k], event_time=tmax[k]))
    return sorted(out, key=lambda r: (r["partition"], r["seq"]))


def windows(judged, size_s, hop_s, grace_s=0, threshold=10, flush=False):
    """Per-record lateness and closing; returns {(key, start_s): (count, closed)} passing threshold."""
    size, hop, grace = size_s * 10**6, hop_s * 10**6, grace_s * 10**6
    counts = defaultdict(int)
    part_of = {}
    stream = {}
    for r in judged:
        if r["state"] != "REJECTED":
            continue
        p = r["partition"]
        et = r["event_time"]
        stream[p] = max(stream.get(p, et), et)
        start = et - et % hop
        while start > et - size:
            if start >= 0 and start + size + grace > stream[p]:
                counts[(r["key"], start)] += 1
                part_of[(r["key"], start)] = p
            start -= hop
    out = {}
    for (k, start), n in counts.items():
        closed = start + size + grace <= stream[part_of[(k, start)]]
        if n >= threshold and (closed or flush):
            out[(k, start // 10**6)] = (n, closed)
    return out
