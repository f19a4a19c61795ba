"""Reference SQL (DuckDB dialect) stating what the ledger and alert queries return.

These are written independently of the Spark plans - a recursive CTE steps each
item's stock row by row, and windows are expanded with ``range`` - and serve as
test oracles over the same tables registered as views under their names.  They
are exact but sequential per item, so they suit test-sized data only.
"""

# The judged ledger: copies once, partition-time fallback, per-item recursion.
JUDGED_CTE = """
WITH RECURSIVE src AS (
  SELECT * FROM txn_events
  QUALIFY row_number() OVER (PARTITION BY "partition", seq ORDER BY key NULLS FIRST, txn_time NULLS FIRST,
      request NULLS FIRST, quantity NULLS FIRST, state NULLS FIRST) = 1
), timed AS (
  SELECT *, coalesce(txn_time, max(txn_time) OVER (PARTITION BY "partition" ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS extracted_time
  FROM src
), rows_in AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
  FROM timed
  WHERE key IS NOT NULL AND extracted_time >= TIMESTAMPTZ '1970-01-01 00:00:00+00'
    AND NOT coalesce(request = 'SHIPPING' AND quantity IS NULL, false)
), steps AS (
  SELECT key, rn,
         CASE WHEN request = 'SHIPPING' THEN CASE WHEN 0 < quantity THEN 'REJECTED' ELSE 'APPROVED' END
              WHEN request = 'ADD' THEN 'APPROVED' ELSE state END AS verdict,
         CASE WHEN request = 'SHIPPING' AND 0 >= quantity THEN 0 - quantity
              WHEN request = 'ADD' THEN coalesce(quantity, 0) ELSE 0 END::BIGINT AS stock_after
  FROM rows_in WHERE rn = 1
  UNION ALL
  SELECT r.key, r.rn,
         CASE WHEN r.request = 'SHIPPING' THEN CASE WHEN p.stock_after < r.quantity THEN 'REJECTED' ELSE 'APPROVED' END
              WHEN r.request = 'ADD' THEN 'APPROVED' ELSE r.state END,
         CASE WHEN r.request = 'SHIPPING' AND p.stock_after >= r.quantity THEN p.stock_after - r.quantity
              WHEN r.request = 'ADD' THEN p.stock_after + coalesce(r.quantity, 0) ELSE p.stock_after END
  FROM steps p JOIN rows_in r ON r.key = p.key AND r.rn = p.rn + 1
), judged AS (
  SELECT r.key, r."partition", r.seq, r.item_id, r.item_name, r.quantity, r.price, r.txn_count, r.txn_time,
         s.verdict AS state, r.request, s.stock_after, r.extracted_time,
         max(r.extracted_time) OVER (PARTITION BY r.key ORDER BY r.seq ROWS UNBOUNDED PRECEDING) AS event_time
  FROM rows_in r JOIN steps s ON s.key = r.key AND s.rn = r.rn
)"""



def windows_cte(settings) -> str:
    """Window stages for ``settings``: (kind, size_s, hop_s, grace_s, phase_s) rows.

    Adds ``rej`` (rejected rows with stream time), ``closing``, ``kept`` (on-time
    pairs, ``ws``/``we`` in microseconds) and ``counts`` (per window, with
    ``closed``).
    """
    values = ", ".join(f"('{k}', {s}, {h}, {g}, {p})" for k, s, h, g, p in settings)
    return JUDGED_CTE + f"""
, rej AS (
  SELECT "partition", seq, key, event_time, epoch_us(event_time) AS t,
         max(event_time) OVER (PARTITION BY "partition" ORDER BY seq ROWS UNBOUNDED PRECEDING) AS stream_time
  FROM judged WHERE state = 'REJECTED'
), closing AS (
  SELECT "partition", epoch_us(max(event_time)) AS final_us FROM rej GROUP BY 1
), settings AS (
  SELECT kind, size_s * 1000000 AS size_us, hop_s * 1000000 AS hop_us, grace_s * 1000000 AS grace_us,
         (phase_s % hop_s) * 1000000 AS phase_us
  FROM (VALUES {values}) v(kind, size_s, hop_s, grace_s, phase_s)
), pairs AS (
  SELECT r.*, s.kind AS window_kind, s.size_us, s.grace_us,
         s.phase_us + floor((r.t - s.phase_us) / s.hop_us)::BIGINT * s.hop_us - g * s.hop_us AS ws
  FROM rej r, settings s, range(0, 60) t(g)
  WHERE g * s.hop_us < s.size_us
), kept AS (
  SELECT *, ws + size_us AS we FROM pairs
  WHERE ws > t - size_us AND ws >= 0 AND ws + size_us + grace_us > epoch_us(stream_time)
), counts AS (
  SELECT k.window_kind, k.key, k.ws, k.we, count(*) AS rejected_count,
         max(k.we + k.grace_us) <= max(c.final_us) AS closed
  FROM kept k JOIN closing c USING ("partition")
  GROUP BY k.window_kind, k.key, k.ws, k.we
)"""


def _ts(us_col: str) -> str:
    return f"make_timestamptz({us_col})"


BOTH_KINDS = [("tumbling", 20, 20, 0, 0), ("hopping", 20, 2, 0, 0)]

# Rejected rows with stream time, window pairs of both kinds, closed counts.
WINDOWS_CTE = windows_cte(BOTH_KINDS) + f"""
, closed AS (
  SELECT window_kind, key, {_ts("ws")} AS window_start, {_ts("we")} AS window_end, rejected_count
  FROM counts WHERE closed
)"""

STOCK_LEDGER_SQL = JUDGED_CTE + """
SELECT key, "partition", seq, item_id, item_name, quantity, price, txn_count, txn_time, state, request, stock_after
FROM judged"""

EVENT_TIME_SQL = JUDGED_CTE + """
SELECT "partition", seq, key, txn_time, extracted_time, event_time FROM judged"""

CURRENT_STOCK_SQL = JUDGED_CTE + """
SELECT key, arg_max(stock_after, seq) AS quantity, arg_max(item_name, seq) AS item_name, max(seq) AS seq
FROM judged GROUP BY key"""

ITEM_LEDGER_SUMMARY_SQL = JUDGED_CTE + """
SELECT key, count(*) AS "rows",
       coalesce(sum(quantity) FILTER (WHERE request = 'ADD'), 0)::BIGINT AS added_qty,
       coalesce(sum(quantity) FILTER (WHERE request = 'SHIPPING' AND state = 'APPROVED'), 0)::BIGINT AS shipped_qty,
       count(*) FILTER (WHERE state = 'APPROVED') AS approved,
       count(*) FILTER (WHERE state = 'REJECTED') AS rejected,
       coalesce(sum(quantity) FILTER (WHERE request = 'SHIPPING' AND state = 'REJECTED'), 0)::BIGINT AS rejected_qty,
       arg_max(stock_after, seq) AS final_stock,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM judged GROUP BY key"""

WINDOWED_COUNT_SQL = JUDGED_CTE + """
SELECT key, to_timestamp(ws) AS window_start, to_timestamp(ws + 20) AS window_end, count(*) AS rejected_count
FROM (SELECT key, floor(epoch_us(event_time) / 20000000)::BIGINT * 20 AS ws FROM judged WHERE state = 'REJECTED')
GROUP BY key, ws"""

FINAL_WINDOW_COUNTS_SQL = WINDOWS_CTE + """
SELECT window_kind, key, window_start, window_end, rejected_count FROM closed"""

TUMBLING_ALERTS_SQL = WINDOWS_CTE + """
SELECT key AS item_id, window_start, window_end, rejected_count,
       printf('Within 20 seconds and rejected times>=10, Tumbling Window captured rejected inventory transactions as itemId %d Count %d', key, rejected_count) AS message
FROM closed WHERE window_kind = 'tumbling' AND rejected_count >= 10"""

HOPPING_ALERTS_SQL = WINDOWS_CTE + """
SELECT key AS item_id, window_start, window_end, rejected_count,
       printf('Hopping Window captured Potential Fraud Alerts as itemId %d Count %d', key, rejected_count) AS message
FROM closed WHERE window_kind = 'hopping' AND rejected_count >= 10"""

LATE_DATA_DROP_SQL = WINDOWS_CTE + f"""
SELECT window_kind, "partition", seq, key, event_time, stream_time,
       {_ts("ws")} AS window_start, {_ts("we")} AS window_end
FROM kept"""

WINDOW_COMPARISON_SQL = WINDOWS_CTE + """
, per_key AS (
  SELECT key,
         count(*) FILTER (WHERE window_kind = 'tumbling' AND rejected_count >= 10) AS t_alerts,
         count(*) FILTER (WHERE window_kind = 'hopping' AND rejected_count >= 10) AS h_alerts,
         max(rejected_count) FILTER (WHERE window_kind = 'tumbling') AS t_peak,
         max(rejected_count) FILTER (WHERE window_kind = 'hopping') AS h_peak,
         min(window_end) FILTER (WHERE window_kind = 'tumbling' AND rejected_count >= 10) AS t_first_end,
         min(window_end) FILTER (WHERE window_kind = 'hopping' AND rejected_count >= 10) AS h_first_end
  FROM closed GROUP BY key
), rejections AS (
  SELECT key, count(*) AS rejections FROM judged WHERE state = 'REJECTED' GROUP BY key
)
SELECT r.key, r.rejections, coalesce(p.t_alerts, 0) AS t_alerts, coalesce(p.h_alerts, 0) AS h_alerts,
       p.t_peak, p.h_peak, p.t_first_end, p.h_first_end,
       CASE WHEN coalesce(p.t_alerts, 0) > 0 AND coalesce(p.h_alerts, 0) > 0 THEN 'both'
            WHEN coalesce(p.t_alerts, 0) > 0 THEN 'tumbling_only'
            WHEN coalesce(p.h_alerts, 0) > 0 THEN 'hopping_only' ELSE 'neither' END AS caught_by
FROM rejections r LEFT JOIN per_key p USING (key)"""

HOT_ITEM_REPORT_SQL = JUDGED_CTE + """
, per_item AS (
  SELECT key, count(*) AS "rows", count(*) FILTER (WHERE state = 'REJECTED') AS rejections FROM judged GROUP BY key
)
SELECT key, "rows", rejections,
       "rows" / sum("rows") OVER () AS row_share,
       rejections / sum(rejections) OVER () AS rejection_share,
       rank() OVER (ORDER BY "rows" DESC) AS rank
FROM per_item"""


# Request elements: bodies to elements (or malformed bodies), fields, checks.
REQUEST_ELEMENTS_CTE = """
WITH b AS (
  SELECT body_id, route, received_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) END AS jt
  FROM request_bodies
), lists AS (
  SELECT *, CASE WHEN jt = 'ARRAY' THEN json_extract(body, '$[*]') END AS items FROM b
), el AS (
  SELECT body_id, route, received_at, 0 AS position, body::JSON AS e FROM lists
  WHERE route = '/inventory/transaction' AND jt = 'OBJECT'
  UNION ALL
  SELECT body_id, route, received_at, (g.i - 1)::INTEGER AS position, items[g.i] AS e
  FROM lists, LATERAL (SELECT unnest(range(1, len(items) + 1)) AS i) g
  WHERE route = '/inventory/transactions' AND len(items) > 0
    AND list_bool_and(list_transform(items, lambda x: json_type(x) = 'OBJECT'))
), parsed AS (
  SELECT body_id, route, received_at, position,
         CASE WHEN json_type(e, '$.itemId') IN ('BIGINT', 'UBIGINT') THEN json_extract(e, '$.itemId')::BIGINT END AS item_id,
         json_extract_string(e, '$.itemName') AS item_name,
         CASE WHEN json_type(e, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN json_extract(e, '$.quantity')::BIGINT
              WHEN json_type(e, '$.quantity') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(e, '$.quantity')), '-?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(e, '$.quantity')) AS BIGINT) END AS quantity,
         CASE WHEN json_type(e, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(e, '$.price')::DOUBLE END AS price,
         json_extract_string(e, '$.requestState') AS request_state
  FROM el
), checked AS (
  SELECT *, CASE WHEN upper(request_state) IN ('ADD', 'SHIPPING') THEN upper(request_state) END AS request,
         TRY_CAST(printf('%.2f', price) AS DECIMAL(18,2)) AS price_rounded
  FROM parsed
), elements AS (
  SELECT *, CASE WHEN request IS NULL THEN 'request_type' WHEN price_rounded IS NULL THEN 'price'
                 WHEN quantity IS NULL THEN 'quantity' END AS error
  FROM checked
), malformed AS (
  SELECT body_id, route FROM b WHERE NOT EXISTS (SELECT 1 FROM el WHERE el.body_id = b.body_id)
)"""

_TXN_TIME = ("CASE WHEN route = '/inventory/transactions' "
             "THEN received_at + to_seconds(position + 1) ELSE received_at END")

VALIDATE_REQUESTS_SQL = REQUEST_ELEMENTS_CTE + """
SELECT body_id, position, error FROM elements
UNION ALL
SELECT body_id, NULL::INTEGER AS position, 'malformed' AS error FROM malformed"""

NORMALIZE_REQUEST_SQL = REQUEST_ELEMENTS_CTE + """
SELECT body_id, position, request_state, request FROM elements"""

ROUND_PRICE_SQL = REQUEST_ELEMENTS_CTE + """
SELECT body_id, position, price, price_rounded FROM elements WHERE price IS NOT NULL"""

BUILD_TRANSACTIONS_SQL = REQUEST_ELEMENTS_CTE + f"""
SELECT body_id, position, item_id, item_name, quantity, price_rounded AS price, NULL::INTEGER AS txn_count,
       {_TXN_TIME} AS txn_time, 'CREATED' AS state, request
FROM elements WHERE error IS NULL"""

REQUEST_ERROR_REPORT_SQL = REQUEST_ELEMENTS_CTE + """
SELECT route, error, count(*) AS requests, count(DISTINCT body_id) AS bodies
FROM (SELECT body_id, route, error FROM elements WHERE error IS NOT NULL
      UNION ALL SELECT body_id, route, 'malformed' FROM malformed)
GROUP BY route, error"""

_SENT_COLUMNS = f"""body_id, position, item_id AS key, item_id, item_name, quantity, price_rounded AS price,
       NULL::INTEGER AS txn_count, {_TXN_TIME} AS txn_time, 'CREATED' AS state, request"""

INGEST_REQUESTS_SQL = REQUEST_ELEMENTS_CTE + f"""
SELECT {_SENT_COLUMNS} FROM elements WHERE route = '/inventory/transaction' AND error IS NULL"""

INGEST_REQUEST_BATCHES_SQL = REQUEST_ELEMENTS_CTE + f"""
, firsts AS (
  SELECT *, min(position) FILTER (WHERE error IS NOT NULL) OVER (PARTITION BY body_id) AS first_invalid
  FROM elements WHERE route = '/inventory/transactions'
)
SELECT {_SENT_COLUMNS} FROM firsts
WHERE error IS NULL AND (first_invalid IS NULL OR position < first_invalid)"""

INGEST_REQUESTS_QUARANTINE_SQL = REQUEST_ELEMENTS_CTE + f"""
SELECT {_SENT_COLUMNS} FROM elements WHERE error IS NULL"""

_TUMBLING_TEXT = ("Within 20 seconds and rejected times>=10, Tumbling Window captured rejected "
                  "inventory transactions as itemId %d Count %d")
_HOPPING_TEXT = "Hopping Window captured Potential Fraud Alerts as itemId %d Count %d"
_MESSAGE = (f"CASE window_kind WHEN 'tumbling' THEN printf('{_TUMBLING_TEXT}', key, rejected_count) "
            f"ELSE printf('{_HOPPING_TEXT}', key, rejected_count) END")

FLUSHED_ALERTS_SQL = windows_cte(BOTH_KINDS) + f"""
SELECT window_kind, key AS item_id, {_ts("ws")} AS window_start, {_ts("we")} AS window_end, rejected_count,
       closed, {_MESSAGE} AS message
FROM counts WHERE rejected_count >= 10"""

UNWINDOW_COUNTS_SQL = WINDOWS_CTE + """
SELECT window_kind, key, rejected_count FROM closed"""

THRESHOLD_FILTER_SQL = WINDOWS_CTE + """
SELECT window_kind, key, window_start, window_end, rejected_count FROM closed WHERE rejected_count >= 10"""

FORMAT_ALERTS_SQL = WINDOWS_CTE + f"""
SELECT window_kind, key AS item_id, window_start, window_end, rejected_count, {_MESSAGE} AS message
FROM closed WHERE rejected_count >= 10"""

ALERT_AUDIT_SQL = WINDOWS_CTE + """
SELECT window_kind, key AS item_id, window_start, rejected_count,
       CASE window_kind
         WHEN 'tumbling' THEN printf('Within 20 seconds and rejected times>=10 ,Tumbling Window captured rejected inventory transactions as itemId %d,  Count %d', key, rejected_count)
         ELSE printf('Peek Within 20 seconds and rejected times>=10 ,Hopping Window captured rejected inventory transactions as itemId %d,  Count %d', key, rejected_count)
       END AS line
FROM closed WHERE rejected_count >= 10"""

LATE_REJECTION_REPORT_SQL = windows_cte(BOTH_KINDS) + """
, per_row AS (
  SELECT window_kind, "partition", seq,
         count(*) FILTER (WHERE NOT (ws > t - size_us AND ws >= 0 AND ws + size_us + grace_us > epoch_us(stream_time))
                          AND ws > t - size_us AND ws >= 0) AS late,
         count(*) FILTER (WHERE ws > t - size_us AND ws >= 0) AS pairs
  FROM pairs GROUP BY ALL
)
SELECT window_kind, "partition", count(*) AS rejected_rows, sum(late)::BIGINT AS late_pairs,
       count(*) FILTER (WHERE late > 0) AS late_rows, count(*) FILTER (WHERE late = pairs) AS lost_rows
FROM per_row GROUP BY ALL"""

ALERT_EPISODES_SQL = WINDOWS_CTE + """
, alerts AS (
  SELECT key AS item_id, window_start, window_end, rejected_count FROM closed
  WHERE window_kind = 'hopping' AND rejected_count >= 10
), marked AS (
  SELECT *, CASE WHEN max(window_end) OVER (PARTITION BY item_id ORDER BY window_start
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > window_start THEN 0 ELSE 1 END AS new_episode
  FROM alerts
), numbered AS (
  SELECT *, sum(new_episode) OVER (PARTITION BY item_id ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked
)
SELECT item_id, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS alerts,
       max(rejected_count) AS peak
FROM numbered GROUP BY item_id, episode"""

WINDOW_PHASE_SWEEP_SQL = windows_cte([(str(p), 20, 20, 0, p) for p in range(20)]) + """
SELECT window_kind::INTEGER AS phase_s, key AS item_id, count(*) AS alerts, max(rejected_count) AS peak
FROM counts WHERE closed AND rejected_count >= 10 GROUP BY ALL"""

# Settings of the alert parameter sweep: (size_s, hop_s, grace_s, threshold).
SWEEP = [(20, 20, 0, 10), (20, 2, 0, 10), (20, 1, 0, 10), (20, 20, 2, 10), (60, 10, 0, 20), (10, 10, 0, 5)]

ALERT_PARAMETER_SWEEP_SQL = windows_cte([(str(i), s, h, g, 0) for i, (s, h, g, _) in enumerate(SWEEP)]) + """
, thresholds AS (
  SELECT * FROM (VALUES """ + ", ".join(
    f"('{i}', {s}, {h}, {g}, {t})" for i, (s, h, g, t) in enumerate(SWEEP)
) + """) v(window_kind, size_s, hop_s, grace_s, threshold)
)
SELECT t.size_s, t.hop_s, t.grace_s, t.threshold::BIGINT AS threshold,
       count(c.key) AS alerts, count(DISTINCT c.key) AS items
FROM thresholds t LEFT JOIN counts c
  ON c.window_kind = t.window_kind AND c.closed AND c.rejected_count >= t.threshold
GROUP BY ALL"""

HOURLY_REJECTIONS_SQL = JUDGED_CTE + """
SELECT key, date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (WHERE request = 'SHIPPING' AND state = 'APPROVED') AS approved,
       count(*) FILTER (WHERE state = 'REJECTED') AS rejected,
       coalesce(sum(quantity) FILTER (WHERE state = 'REJECTED'), 0)::BIGINT AS rejected_qty
FROM judged WHERE request = 'SHIPPING' OR state = 'REJECTED'
GROUP BY ALL"""

LATEST_TRANSACTION_SQL = JUDGED_CTE + """
SELECT key, "partition", seq, event_time, item_id, item_name, quantity, price, txn_count, txn_time, state, request
FROM judged"""

REJECTED_TRANSACTIONS_SQL = LATEST_TRANSACTION_SQL + """
WHERE state = 'REJECTED'"""

# Raw transaction-topic records decoded: 8-byte signed keys, JSON values.
_KEY = ("CASE WHEN octet_length(key) = 8 THEN (('0x' || hex(key))::UBIGINT::HUGEINT - "
        "CASE WHEN ('0x' || hex(key))::UBIGINT >= 9223372036854775808 THEN 18446744073709551616::HUGEINT "
        "ELSE 0 END)::BIGINT END")


def _wire_time_sql(txt: str, field: str) -> str:
    v = f"json_extract_string({txt}, '$.{field}')"
    parts = f"regexp_extract({v}, '^(\\d{{2}})-(\\d{{2}})-(\\d{{4}}) (\\d{{2}}):(\\d{{2}}):(\\d{{2}})$', ['d','mo','y','h','mi','s'])"
    return f"""CASE
      WHEN regexp_full_match({v}, '-?[0-9]+') AND NOT regexp_matches({txt}, '"{field}"\\s*:\\s*"')
        THEN make_timestamptz(TRY_CAST({v} AS BIGINT) * 1000)
      WHEN regexp_full_match({v}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           AND {parts}.d::INT BETWEEN 1 AND 31 AND {parts}.mo::INT BETWEEN 1 AND 12
           AND {parts}.h::INT BETWEEN 0 AND 23 AND {parts}.mi::INT BETWEEN 0 AND 59 AND {parts}.s::INT BETWEEN 0 AND 59
        THEN make_timestamptz({parts}.y::INT, {parts}.mo::INT, 1,
                              CASE WHEN {parts}.h::INT = 12 THEN 0 ELSE {parts}.h::INT END,
                              {parts}.mi::INT, {parts}.s::INT, 'UTC') + to_days({parts}.d::INT - 1)
    END"""


_DIGITS = "regexp_full_match({0}, '-?[0-9]+')"

def decoded_transactions_cte(records: str = "txn_log") -> str:
    """Decoded transaction records of ``records`` (a table or parenthesised query)."""
    return f"""
WITH recs AS (
  SELECT DISTINCT "partition", "offset", key, value FROM {records}
), base AS (
  SELECT "partition", "offset" AS seq, key AS raw_key, {_KEY} AS key, decode(value) AS txt FROM recs
), fields AS (
  SELECT *,
    json_extract_string(txt, '$.itemId') AS t_item, json_extract_string(txt, '$.quantity') AS t_qty,
    json_extract_string(txt, '$.price') AS t_price, json_extract_string(txt, '$.count') AS t_count,
    json_extract_string(txt, '$.time') AS t_time, json_extract_string(txt, '$.state') AS t_state,
    json_extract_string(txt, '$.transactionRequest') AS t_request,
    json_valid(txt) AND json_type(txt) = 'OBJECT' AS is_obj
  FROM base WHERE txt IS NOT NULL AND (raw_key IS NULL OR octet_length(raw_key) = 8)
), typed AS (
  SELECT *,
    CASE WHEN {_DIGITS.format("t_item")} THEN TRY_CAST(t_item AS BIGINT) END AS item_id,
    TRY_CAST(trunc(TRY_CAST(t_qty AS DECIMAL(38,6))) AS BIGINT) AS quantity,
    CASE WHEN json_exists(txt, '$.price') THEN TRY_CAST(t_price AS DECIMAL(18,2)) ELSE 0.00::DECIMAL(18,2) END AS price,
    CASE WHEN {_DIGITS.format("t_count")} THEN TRY_CAST(t_count AS INTEGER) END AS txn_count,
    {_wire_time_sql("txt", "time")} AS txn_time,
    CASE WHEN json_exists(txt, '$.state') THEN t_state ELSE 'CREATED' END AS state,
    t_request AS request
  FROM fields WHERE is_obj
), decoded AS (
  SELECT "partition", seq, key, item_id, json_extract_string(txt, '$.itemName') AS item_name, quantity, price,
         txn_count, txn_time, state, request
  FROM typed
  WHERE NOT (t_item IS NOT NULL AND item_id IS NULL)
    AND NOT (t_qty IS NOT NULL AND quantity IS NULL)
    AND NOT (t_price IS NOT NULL AND price IS NULL)
    AND NOT (t_count IS NOT NULL AND txn_count IS NULL)
    AND NOT (t_time IS NOT NULL AND txn_time IS NULL)
    AND (state IS NULL OR state IN ('CREATED', 'APPROVED', 'REJECTED'))
    AND (request IS NULL OR request IN ('ADD', 'SHIPPING'))
)"""


DECODE_TRANSACTIONS_SQL = decoded_transactions_cte() + """
SELECT * FROM decoded"""


def _over_decoded(sql: str) -> str:
    return sql.replace("SELECT * FROM txn_events", f"SELECT * FROM ({DECODE_TRANSACTIONS_SQL})", 1)


RAW_LOG_TUMBLING_ALERTS_SQL = _over_decoded(TUMBLING_ALERTS_SQL)
RAW_LOG_HOPPING_ALERTS_SQL = _over_decoded(HOPPING_ALERTS_SQL)

TRANSACTION_SOURCE_SQL = f"""
SELECT DISTINCT "partition", "offset" AS seq, {_KEY} AS key, decode(value) AS value, log_time FROM txn_log"""

_ALERT_FIELDS = f"""
  SELECT DISTINCT "partition", "offset", key AS raw_key, {_KEY} AS key, decode(value) AS txt
  FROM output_log WHERE topic = 'potential-fraud-alert'"""

DECODE_ALERTS_SQL = f"""
WITH recs AS ({_ALERT_FIELDS}
), fields AS (
  SELECT *, json_extract_string(txt, '$.itemId') AS t_item,
         json_extract_string(txt, '$.rejectedTransactionCount') AS t_count
  FROM recs
  WHERE txt IS NOT NULL AND (raw_key IS NULL OR octet_length(raw_key) = 8)
    AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), typed AS (
  SELECT *, CASE WHEN {_DIGITS.format("t_item")} THEN TRY_CAST(t_item AS BIGINT) END AS item_id,
         TRY_CAST(trunc(TRY_CAST(t_count AS DECIMAL(38,6))) AS BIGINT) AS rejected_count
  FROM fields
)
SELECT "partition", "offset", key, item_id, rejected_count, json_extract_string(txt, '$.message') AS message
FROM typed
WHERE NOT (t_item IS NOT NULL AND item_id IS NULL) AND NOT (t_count IS NOT NULL AND rejected_count IS NULL)"""

READ_OUTPUTS_SQL = decoded_transactions_cte(
    "(SELECT * FROM output_log WHERE topic = 'rejected-transactions')"
) + f"""
SELECT 'rejected-transactions' AS topic, "partition", seq AS "offset", key, item_id, quantity, state, request,
       txn_time, NULL::BIGINT AS rejected_count, NULL::VARCHAR AS message
FROM decoded
UNION ALL
SELECT 'potential-fraud-alert', "partition", "offset", key, item_id, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR,
       NULL::TIMESTAMPTZ, rejected_count, message
FROM ({DECODE_ALERTS_SQL})"""


def _assigned(kind: str) -> str:
    return windows_cte(BOTH_KINDS) + f"""
SELECT "partition", seq, key, event_time, {_ts("ws")} AS window_start, {_ts("ws + size_us")} AS window_end
FROM pairs WHERE window_kind = '{kind}' AND ws > t - size_us AND ws >= 0"""


TUMBLING_WINDOWS_SQL = _assigned("tumbling")
HOPPING_WINDOWS_SQL = _assigned("hopping")

REJECTED_SINK_SQL = JUDGED_CTE + """
SELECT key, "partition", seq, item_id, item_name, quantity, price, txn_count, txn_time, state, request
FROM judged WHERE state = 'REJECTED'"""

KEYED_FOLD_SQL = JUDGED_CTE + """
SELECT key, seq, "partition", stock_after AS stock FROM judged"""

_LATEST = """struct_pack(item_id := item_id, item_name := item_name, quantity := quantity, price := price,
                   txn_count := txn_count, txn_time := txn_time, state := state, request := request)"""

CHANGELOG_CTE = JUDGED_CTE + f"""
, changelog AS (
  SELECT key, "partition", seq, item_id, item_name, stock_after AS quantity, price, txn_time AS last_update,
         {_LATEST} AS latest_transaction, event_time
  FROM judged
)"""

INVENTORY_CHANGELOG_SQL = CHANGELOG_CTE + """
SELECT * FROM changelog"""

INVENTORY_SINK_SQL = CHANGELOG_CTE + """
SELECT * EXCLUDE (event_time) FROM changelog"""

CURRENT_INVENTORY_SQL = CHANGELOG_CTE + """
SELECT key, item_id, item_name, quantity, price, last_update, latest_transaction, seq
FROM changelog QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1"""

INVENTORY_AS_OF_SQL = CHANGELOG_CTE + """
SELECT key, seq, event_time, item_name, quantity, price, latest_transaction
FROM changelog WHERE event_time <= TIMESTAMPTZ '2026-05-04 10:00:00+00'
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1"""

# Resume: skip records at or below each partition's committed offset (they
# still set partition time) and start each item from its saved stock.
RESUME_JUDGED_CTE = JUDGED_CTE.replace(
    """  FROM timed
  WHERE key IS NOT NULL""",
    """  FROM timed
  LEFT JOIN (SELECT "partition" AS cp, max(committed_seq) AS committed FROM inventory_snapshot GROUP BY 1) c
    ON c.cp = timed."partition"
  WHERE key IS NOT NULL AND (c.committed IS NULL OR seq > c.committed)""",
).replace(
    """  FROM rows_in WHERE rn = 1
  UNION ALL""",
    """  FROM (SELECT r.* EXCLUDE (quantity), r.quantity, coalesce(s.quantity, 0) AS b0
        FROM rows_in r LEFT JOIN inventory_snapshot s ON s.item_id = r.key) rows_in
  WHERE rn = 1
  UNION ALL""",
).replace(
    """         CASE WHEN request = 'SHIPPING' THEN CASE WHEN 0 < quantity THEN 'REJECTED' ELSE 'APPROVED' END
              WHEN request = 'ADD' THEN 'APPROVED' ELSE state END AS verdict,
         CASE WHEN request = 'SHIPPING' AND 0 >= quantity THEN 0 - quantity
              WHEN request = 'ADD' THEN coalesce(quantity, 0) ELSE 0 END::BIGINT AS stock_after""",
    """         CASE WHEN request = 'SHIPPING' THEN CASE WHEN b0 < quantity THEN 'REJECTED' ELSE 'APPROVED' END
              WHEN request = 'ADD' THEN 'APPROVED' ELSE state END AS verdict,
         CASE WHEN request = 'SHIPPING' AND b0 >= quantity THEN b0 - quantity
              WHEN request = 'ADD' THEN b0 + coalesce(quantity, 0) ELSE b0 END::BIGINT AS stock_after""",
)

RESUME_LEDGER_SQL = RESUME_JUDGED_CTE + """
SELECT key, "partition", seq, item_id, item_name, quantity, price, txn_count, txn_time, state, request, stock_after
FROM judged"""

SNAPSHOT_UPSERT_SQL = RESUME_JUDGED_CTE + f"""
, latest AS (
  SELECT key AS item_id, "partition", item_name, stock_after AS quantity, price, txn_time AS last_update,
         {_LATEST} AS latest_transaction
  FROM judged QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
), kept AS (
  SELECT item_id, "partition", item_name, quantity, price, last_update, latest_transaction
  FROM inventory_snapshot WHERE item_id NOT IN (SELECT item_id FROM latest)
), saved AS (
  SELECT "partition", max(committed_seq) AS c FROM inventory_snapshot GROUP BY 1
), seen AS (
  SELECT "partition", max(seq) AS m FROM txn_events GROUP BY 1
), offsets AS (
  SELECT coalesce(saved."partition", seen."partition") AS "partition",
         greatest(coalesce(c, m), coalesce(m, c)) AS committed_seq
  FROM saved FULL JOIN seen ON saved."partition" = seen."partition"
)
SELECT u.item_id, u."partition", o.committed_seq, u.item_name, u.quantity, u.price, u.last_update,
       u.latest_transaction
FROM (SELECT * FROM latest UNION ALL SELECT * FROM kept) u LEFT JOIN offsets o ON o."partition" = u."partition"
"""


def _txn_from_json(txt: str) -> tuple[dict, str]:
    """Typed transaction fields of JSON text ``txt`` and the predicate that it decodes."""

    def v(field):
        return f"json_extract_string({txt}, '$.{field}')"

    fields = {
        "item_id": f"CASE WHEN {_DIGITS.format(v('itemId'))} THEN TRY_CAST({v('itemId')} AS BIGINT) END",
        "item_name": v("itemName"),
        "quantity": f"TRY_CAST(trunc(TRY_CAST({v('quantity')} AS DECIMAL(38,6))) AS BIGINT)",
        "price": (f"CASE WHEN json_exists({txt}, '$.price') THEN TRY_CAST({v('price')} AS DECIMAL(18,2)) "
                  "ELSE 0.00::DECIMAL(18,2) END"),
        "txn_count": f"CASE WHEN {_DIGITS.format(v('count'))} THEN TRY_CAST({v('count')} AS INTEGER) END",
        "txn_time": _wire_time_sql(txt, "time"),
        "state": f"CASE WHEN json_exists({txt}, '$.state') THEN {v('state')} ELSE 'CREATED' END",
        "request": v("transactionRequest"),
    }
    ok = " AND ".join([
        f"coalesce(CASE WHEN json_valid({txt}) THEN json_type({txt}) = 'OBJECT' END, false)",
        f"NOT ({v('itemId')} IS NOT NULL AND ({fields['item_id']}) IS NULL)",
        f"NOT ({v('quantity')} IS NOT NULL AND ({fields['quantity']}) IS NULL)",
        f"NOT ({v('price')} IS NOT NULL AND ({fields['price']}) IS NULL)",
        f"NOT ({v('count')} IS NOT NULL AND ({fields['txn_count']}) IS NULL)",
        f"NOT ({v('time')} IS NOT NULL AND ({fields['txn_time']}) IS NULL)",
        f"coalesce(({fields['state']}) IN ('CREATED', 'APPROVED', 'REJECTED'), ({fields['state']}) IS NULL)",
        f"coalesce(({fields['request']}) IN ('ADD', 'SHIPPING'), ({fields['request']}) IS NULL)",
    ])
    return fields, ok


_NESTED, _NESTED_OK = _txn_from_json("nested")

DECODE_INVENTORY_UPDATES_SQL = f"""
WITH recs AS (
  SELECT DISTINCT "partition", "offset", key AS raw_key, {_KEY} AS key, decode(value) AS txt
  FROM output_log WHERE topic = 'inventory'
), objs AS (
  SELECT *, json_extract_string(txt, '$.itemId') AS t_item, json_extract_string(txt, '$.quantity') AS t_qty,
         json_extract_string(txt, '$.price') AS t_price, json_extract_string(txt, '$.lastUpdate') AS t_time,
         CASE WHEN json_type(txt, '$.latestTransaction') <> 'NULL'
              THEN json_extract(txt, '$.latestTransaction')::VARCHAR END AS nested
  FROM recs
  WHERE txt IS NOT NULL AND (raw_key IS NULL OR octet_length(raw_key) = 8)
    AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), typed AS (
  SELECT *,
    CASE WHEN {_DIGITS.format("t_item")} THEN TRY_CAST(t_item AS BIGINT) END AS item_id,
    TRY_CAST(trunc(TRY_CAST(t_qty AS DECIMAL(38,6))) AS BIGINT) AS qty,
    TRY_CAST(t_price AS DECIMAL(18,2)) AS price_val,
    {_wire_time_sql("txt", "lastUpdate")} AS last_update
  FROM objs
)
SELECT "partition", "offset", key,
       CASE WHEN json_exists(txt, '$.itemId') THEN item_id ELSE 0 END AS item_id,
       CASE WHEN json_exists(txt, '$.itemName') THEN json_extract_string(txt, '$.itemName') ELSE '' END AS item_name,
       CASE WHEN json_exists(txt, '$.quantity') THEN qty ELSE 0 END AS quantity,
       CASE WHEN json_exists(txt, '$.price') THEN price_val ELSE 0.00::DECIMAL(18,2) END AS price,
       last_update,
       CASE WHEN nested IS NOT NULL THEN struct_pack({", ".join(f"{k} := {e}" for k, e in _NESTED.items())}) END
         AS latest_transaction
FROM typed
WHERE NOT (t_item IS NOT NULL AND item_id IS NULL) AND NOT (t_qty IS NOT NULL AND qty IS NULL)
  AND NOT (t_price IS NOT NULL AND price_val IS NULL) AND NOT (t_time IS NOT NULL AND last_update IS NULL)
  AND (nested IS NULL OR ({_NESTED_OK}))"""

SNAPSHOT_DRIFT_SQL = JUDGED_CTE.replace(
    "SELECT * FROM txn_events",
    """SELECT t.* FROM txn_events t
  JOIN (SELECT "partition" AS cp, max(committed_seq) AS committed FROM inventory_snapshot GROUP BY 1) c
    ON c.cp = t."partition" AND t.seq <= c.committed""",
    1,
) + """
, replayed AS (
  SELECT key AS item_id, arg_max(stock_after, seq) AS replayed_quantity FROM judged GROUP BY key
)
SELECT coalesce(s.item_id, r.item_id) AS item_id, s."partition", s.quantity AS snapshot_quantity,
       r.replayed_quantity, s.quantity - r.replayed_quantity AS drift
FROM inventory_snapshot s FULL JOIN replayed r ON r.item_id = s.item_id"""


def _txn_reason(txt: str) -> str:
    """The first failing check of a transaction JSON value (null when it decodes)."""
    f, _ = _txn_from_json(txt)

    def v(field):
        return f"json_extract_string({txt}, '$.{field}')"

    return f"""CASE
      WHEN NOT coalesce(CASE WHEN json_valid({txt}) THEN json_type({txt}) = 'OBJECT' END, false) THEN 'malformed_json'
      WHEN {v('itemId')} IS NOT NULL AND ({f['item_id']}) IS NULL THEN 'bad_item_id'
      WHEN {v('quantity')} IS NOT NULL AND ({f['quantity']}) IS NULL THEN 'bad_quantity'
      WHEN {v('price')} IS NOT NULL AND ({f['price']}) IS NULL THEN 'bad_price'
      WHEN {v('count')} IS NOT NULL AND ({f['txn_count']}) IS NULL THEN 'bad_count'
      WHEN {v('time')} IS NOT NULL AND ({f['txn_time']}) IS NULL THEN 'bad_time'
      WHEN ({f['state']}) IS NOT NULL AND ({f['state']}) NOT IN ('CREATED', 'APPROVED', 'REJECTED') THEN 'bad_state'
      WHEN ({f['request']}) IS NOT NULL AND ({f['request']}) NOT IN ('ADD', 'SHIPPING') THEN 'bad_request'
    END"""


def _record_reason(rest: str) -> str:
    return (f"CASE WHEN key IS NOT NULL AND octet_length(key) <> 8 THEN 'bad_key' "
            f"WHEN value IS NULL THEN 'null_value' ELSE {rest} END")


_ALERT_REASON = """CASE
      WHEN NOT coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) THEN 'malformed_json'
      WHEN json_extract_string(txt, '$.itemId') IS NOT NULL
           AND (NOT regexp_full_match(json_extract_string(txt, '$.itemId'), '-?[0-9]+')
                OR TRY_CAST(json_extract_string(txt, '$.itemId') AS BIGINT) IS NULL) THEN 'bad_item_id'
      WHEN json_extract_string(txt, '$.rejectedTransactionCount') IS NOT NULL
           AND TRY_CAST(trunc(TRY_CAST(json_extract_string(txt, '$.rejectedTransactionCount') AS DECIMAL(38,6)))
                        AS BIGINT) IS NULL THEN 'bad_count'
    END"""

_INVENTORY_REASON = f"""CASE
      WHEN NOT coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) THEN 'malformed_json'
      WHEN json_extract_string(txt, '$.itemId') IS NOT NULL
           AND (NOT regexp_full_match(json_extract_string(txt, '$.itemId'), '-?[0-9]+')
                OR TRY_CAST(json_extract_string(txt, '$.itemId') AS BIGINT) IS NULL) THEN 'bad_item_id'
      WHEN json_extract_string(txt, '$.quantity') IS NOT NULL
           AND TRY_CAST(trunc(TRY_CAST(json_extract_string(txt, '$.quantity') AS DECIMAL(38,6))) AS BIGINT) IS NULL
        THEN 'bad_quantity'
      WHEN json_extract_string(txt, '$.price') IS NOT NULL
           AND TRY_CAST(json_extract_string(txt, '$.price') AS DECIMAL(18,2)) IS NULL THEN 'bad_price'
      WHEN json_extract_string(txt, '$.lastUpdate') IS NOT NULL AND ({_wire_time_sql("txt", "lastUpdate")}) IS NULL
        THEN 'bad_time'
      WHEN json_type(txt, '$.latestTransaction') <> 'NULL'
        THEN 'latest_transaction:' || ({_txn_reason("json_extract(txt, '$.latestTransaction')::VARCHAR")})
    END"""


def _reasons(source: str, records: str, reason: str) -> str:
    return f"""SELECT '{source}' AS source, reason, count(*) AS records FROM (
  SELECT {_record_reason(reason)} AS reason
  FROM (SELECT key, value, decode(value) AS txt FROM (SELECT DISTINCT * FROM {records}))
) WHERE reason IS NOT NULL GROUP BY reason"""


QUARANTINE_REPORT_SQL = "\nUNION ALL\n".join([
    _reasons("txn_log", "txn_log", _txn_reason("txt")),
    _reasons("output_log:inventory",
             "(SELECT topic, \"partition\", \"offset\", key, value FROM output_log WHERE topic = 'inventory')",
             _INVENTORY_REASON),
    _reasons("output_log:potential-fraud-alert",
             "(SELECT topic, \"partition\", \"offset\", key, value FROM output_log "
             "WHERE topic = 'potential-fraud-alert')",
             _ALERT_REASON),
    _reasons("output_log:rejected-transactions",
             "(SELECT topic, \"partition\", \"offset\", key, value FROM output_log "
             "WHERE topic = 'rejected-transactions')",
             _txn_reason("txt")),
    "SELECT 'txn_events' AS source, 'shipping_without_quantity' AS reason, count(*) AS records FROM ("
    + JUDGED_CTE.replace("    AND NOT coalesce(request = 'SHIPPING' AND quantity IS NULL, false)\n", "")
    + " SELECT * FROM rows_in WHERE request = 'SHIPPING' AND quantity IS NULL) HAVING count(*) > 0",
    "SELECT 'request_bodies' AS source, error AS reason, sum(requests)::BIGINT AS records FROM ("
    + REQUEST_ERROR_REPORT_SQL + ") GROUP BY error",
])

# Wire encodings (values compare as parsed JSON).
_KEY_BYTES = "CASE WHEN key IS NOT NULL THEN unhex(lpad(hex(key), 16, '0')) END"
_WIRE_TEXT = "strftime({0}, '%d-%m-%Y %I:%M:%S')"


def _txn_object(prefix: str = "") -> str:
    c = (lambda n: f"{prefix}{n}")
    return (f"json_object('itemId', {c('item_id')}, 'itemName', {c('item_name')}, 'quantity', {c('quantity')}, "
            f"'price', {c('price')}, 'count', {c('txn_count')}, 'time', {_WIRE_TEXT.format(c('txn_time'))}, "
            f"'state', {c('state')}, 'transactionRequest', {c('request')})")


ENCODE_RECORDS_SQL = f"""
SELECT "partition", seq, {_KEY_BYTES} AS key, encode({_txn_object()}::VARCHAR) AS value
FROM (SELECT DISTINCT * FROM txn_events)"""

ENCODE_INVENTORY_UPDATES_SQL = JUDGED_CTE + f"""
SELECT "partition", seq, {_KEY_BYTES} AS key,
       encode(json_object('itemId', item_id, 'itemName', item_name, 'quantity', stock_after, 'price', price,
                          'lastUpdate', {_WIRE_TEXT.format("txn_time")},
                          'latestTransaction', {_txn_object()})::VARCHAR) AS value
FROM judged"""

ALERT_SINK_SQL = WINDOWS_CTE + f"""
SELECT window_kind, key AS item_id, window_start, window_end, rejected_count, {_MESSAGE} AS message,
       encode(json_object('itemId', key, 'rejectedTransactionCount', rejected_count,
                          'message', {_MESSAGE})::VARCHAR) AS value
FROM closed WHERE rejected_count >= 10"""
