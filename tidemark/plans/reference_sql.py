"""Reference SQL (DuckDB dialect) stating what the jobs compute, for testing.

Each constant is a self-contained query over the landed topic tables,
registered as views under their table names.  They are written independently
of the Spark plans -- JSON type checks with ``json_type``, ordered windows
over whole partitions, range self-joins -- so a test comparing both catches
mistakes in either.  Times are returned as UTC timestamps.
"""

from __future__ import annotations

# Time text accepted as an ISO local date-time.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"

# Distinct order records, classified, with typed fields of accepted ones.
_ORDERS = f"""
rec AS (
  SELECT part_no, log_offset, any_value(key) AS key, any_value(payload) AS payload, any_value(ts) AS ts
  FROM order_log GROUP BY part_no, log_offset
),
js AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND payload <> '' AND json_valid(payload) THEN payload::JSON END AS j FROM rec
),
fld AS (
  SELECT *,
    coalesce(json_extract_string(j, '$.orderedDateTime'), json_extract_string(j, '$.orderDateTime')) AS t_text,
    CASE WHEN json_type(j, '$.orderLineItems') IS NOT NULL AND json_type(j, '$.orderLineItems') <> 'NULL'
         THEN json_extract(j, '$.orderLineItems') ELSE json_extract(j, '$.orderLineItemList') END AS items
  FROM js
),
cls AS (
  SELECT *,
    CASE
      WHEN payload IS NULL THEN 'null_payload'
      WHEN j IS NULL THEN 'malformed_json'
      WHEN json_type(j) <> 'OBJECT' THEN 'invalid_field'
      WHEN coalesce(json_type(j, '$.orderId') NOT IN ('BIGINT', 'UBIGINT'), true)
        OR TRY_CAST(json_extract_string(j, '$.orderId') AS INTEGER) IS NULL THEN 'invalid_field'
      WHEN coalesce(json_type(j, '$.locationId') <> 'VARCHAR', true) THEN 'invalid_field'
      WHEN coalesce(json_type(j, '$.finalAmount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true) THEN 'invalid_field'
      WHEN coalesce(json_type(j, '$.orderType') <> 'VARCHAR', true)
        OR json_extract_string(j, '$.orderType') NOT IN ('GENERAL', 'RESTAURANT') THEN 'invalid_field'
      WHEN t_text IS NOT NULL AND NOT regexp_full_match(t_text, '{_ISO}') THEN 'invalid_field'
      ELSE NULL
    END AS reason
  FROM fld
),
acc AS (
  SELECT part_no, log_offset, key,
    json_extract_string(j, '$.orderId')::INTEGER AS order_id,
    json_extract_string(j, '$.locationId') AS location_id,
    json_extract_string(j, '$.finalAmount')::DECIMAL(18,2) AS final_amount,
    json_extract_string(j, '$.orderType') AS order_type,
    items,
    CAST(t_text AS TIMESTAMP) + INTERVAL 6 HOUR AS event_time,
    ts::TIMESTAMP AS ts
  FROM cls WHERE reason IS NULL
)"""

# Accepted orders with event time (partition-time fallback) and stream time.
_ORDERS_ET = _ORDERS + """,
pt AS (
  SELECT *, max(event_time) OVER (PARTITION BY part_no ORDER BY log_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ptime
  FROM acc
),
oet AS (
  SELECT *, coalesce(event_time, ptime) AS et, greatest(event_time, ptime) AS stream_time
  FROM pt WHERE coalesce(event_time, ptime) IS NOT NULL
)"""

# Valid store changes with a key.
_STORES = """
srec AS (
  SELECT part_no, log_offset, any_value(key) AS key, any_value(payload) AS payload, any_value(ts)::TIMESTAMP AS ts
  FROM store_log GROUP BY part_no, log_offset
),
sj AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND payload <> '' AND json_valid(payload) THEN payload::JSON END AS j FROM srec
),
sch AS (
  SELECT part_no, log_offset, key, ts, payload IS NULL AS deleted,
    json_extract_string(j, '$.address.addressLine1') AS address_line1,
    json_extract_string(j, '$.address.addressLine2') AS address_line2,
    json_extract_string(j, '$.address.city') AS city,
    json_extract_string(j, '$.address.state') AS state,
    json_extract_string(j, '$.address.zip') AS zip,
    json_extract_string(j, '$.contactNum') AS contact_num
  FROM sj
  WHERE key IS NOT NULL AND (payload IS NULL OR (j IS NOT NULL AND json_type(j) = 'OBJECT'
        AND coalesce(json_type(j, '$.address') IN ('OBJECT', 'NULL'), true)))
),
snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, part_no DESC, log_offset DESC) AS rn FROM sch
  ) WHERE rn = 1 AND NOT deleted
)"""

INGEST_ORDERS = f"""WITH {_ORDERS}
SELECT part_no, log_offset, order_id, location_id, final_amount, order_type,
       from_json(items, '[{{"item": "VARCHAR", "count": "INTEGER", "amount": "DECIMAL(18,2)"}}]') AS line_items,
       event_time, ts
FROM acc"""

DEAD_LETTER = f"""WITH {_ORDERS}
SELECT part_no, log_offset, key, payload, reason FROM cls WHERE reason IS NOT NULL"""

SKIP_CORRUPT = f"""WITH {_ORDERS}
SELECT part_no, reason, count(*) AS skipped FROM cls WHERE reason IS NOT NULL GROUP BY ALL"""

ERROR_BUDGET = f"""WITH {_ORDERS},
e AS (SELECT part_no, log_offset, row_number() OVER (PARTITION BY part_no ORDER BY log_offset) AS rk
      FROM cls WHERE reason IN ('malformed_json', 'invalid_field'))
SELECT part_no, count(rk) AS undecodable, min(CASE WHEN rk = 26 THEN log_offset END) AS first_failure_offset
FROM (SELECT DISTINCT part_no FROM order_log) LEFT JOIN e USING (part_no) GROUP BY part_no"""

STORE_SNAPSHOT = f"""WITH {_STORES}
SELECT key AS location_id, address_line1, address_line2, city, state, zip, contact_num FROM snap"""

STORE_CHANGELOG = f"""WITH {_STORES}
SELECT part_no, log_offset, key AS location_id, deleted, city, state, zip, ts FROM sch"""

TABLE_FILTER = f"""WITH {_STORES}
SELECT part_no, log_offset, key AS location_id, deleted OR coalesce(state <> 'TX', true) AS deleted, state FROM sch"""

STORE_REVENUE = f"""WITH {_ORDERS}, {_STORES}
SELECT a.order_type, a.location_id, count(*) AS order_count, sum(a.final_amount) AS revenue,
       s.address_line1, s.address_line2, s.city, s.state, s.zip, s.contact_num
FROM acc a JOIN snap s ON a.location_id = s.key
GROUP BY ALL"""

STORE_ORDER_COUNTS = f"""WITH {_ORDERS}, {_STORES}
SELECT a.order_type, a.location_id, count(*) AS order_count,
       s.address_line1, s.address_line2, s.city, s.state, s.zip, s.contact_num
FROM acc a JOIN snap s ON a.location_id = s.key
GROUP BY ALL"""

REVENUE_ALL_TYPES = f"""WITH {_ORDERS}
SELECT location_id, order_type, count(*) AS order_count, sum(final_amount) AS revenue FROM acc GROUP BY ALL"""

REVENUE_BY_TYPE = f"""WITH {_ORDERS}
SELECT location_id, order_type, count(*) AS order_count, sum(final_amount) AS revenue FROM acc
WHERE order_type = 'RESTAURANT' GROUP BY ALL"""

REVENUE_BY_LOCATION = f"""WITH {_ORDERS}
SELECT location_id, order_type, count(*) AS order_count, sum(final_amount) AS revenue FROM acc
WHERE order_type = 'GENERAL' AND location_id = 'store_1000' GROUP BY ALL"""

REVENUE_BY_KEY = f"""WITH {_ORDERS}
SELECT location_id, count(*) AS order_count, sum(final_amount) AS revenue FROM acc GROUP BY ALL"""

COUNTS_ALL_TYPES = f"""WITH {_ORDERS}
SELECT location_id, count(*) AS order_count, order_type FROM acc GROUP BY ALL"""

COUNTS_BY_TYPE = f"""WITH {_ORDERS}
SELECT location_id, count(*) AS order_count FROM acc WHERE order_type = 'GENERAL' GROUP BY ALL"""

COUNT_BY_LOCATION = f"""WITH {_ORDERS}
SELECT location_id, count(*) AS order_count FROM acc
WHERE order_type = 'GENERAL' AND location_id = 'store_1000' GROUP BY ALL"""

MATERIALIZE_ORDER_VIEWS = f"""WITH {_ORDERS}
SELECT order_type, location_id, count(*) AS order_count FROM acc GROUP BY ALL"""

STREAM_FILTER = f"""WITH {_ORDERS}
SELECT part_no, log_offset, location_id, order_type, final_amount FROM acc WHERE final_amount > 100.00"""

SELECT_KEY = f"""WITH {_ORDERS}
SELECT part_no, log_offset, location_id AS key, order_id, order_type, final_amount, ts FROM acc"""

MAP_VALUES = f"""WITH {_ORDERS}
SELECT part_no, log_offset, key, location_id, final_amount, ts FROM acc"""

ROUTE_REVENUE = f"""WITH {_ORDERS}
SELECT part_no, log_offset, order_type, location_id, final_amount FROM acc"""

SPLIT_BRANCHES = f"""WITH {_ORDERS}
SELECT part_no, log_offset,
  CASE json_extract_string(j, '$.orderType') WHEN 'GENERAL' THEN 'general_orders' ELSE 'restaurant_orders' END AS branch,
  json_extract_string(j, '$.locationId') AS location_id,
  json_extract_string(j, '$.finalAmount')::DECIMAL(18,2) AS final_amount
FROM cls
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.locationId') = 'VARCHAR'
  AND json_type(j, '$.finalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(j, '$.orderType') = 'VARCHAR' AND json_extract_string(j, '$.orderType') IN ('GENERAL', 'RESTAURANT')"""

FLAT_MAP = f"""WITH {_ORDERS},
li AS (SELECT part_no, log_offset, location_id, order_type, items, unnest(range(json_array_length(items)::BIGINT)) AS position
       FROM acc WHERE items IS NOT NULL)
SELECT part_no, log_offset, position::INTEGER AS position, location_id, order_type,
  json_extract_string(items, '$[' || position || '].item') AS item,
  json_extract_string(items, '$[' || position || '].count')::INTEGER AS count,
  json_extract_string(items, '$[' || position || '].amount')::DECIMAL(18,2) AS amount
FROM li"""

ORDER_LINE_ITEM_TOTALS = f"""WITH f AS ({FLAT_MAP})
SELECT location_id, item, sum(count)::BIGINT AS quantity, sum(amount) AS amount,
       count(DISTINCT (part_no, log_offset)) AS orders
FROM f GROUP BY ALL"""

EVENT_TIME_LOCAL = f"""WITH {_ORDERS_ET}
SELECT part_no, log_offset, et AS event_time, CASE WHEN event_time IS NOT NULL THEN 'payload' ELSE 'partition' END AS source
FROM oet"""

LATE_RECORDS = f"""WITH {_ORDERS_ET}
SELECT part_no, log_offset, et AS event_time, stream_time,
  (epoch_us(stream_time) - epoch_us(et)) // 1000 AS delay_ms,
  time_bucket(INTERVAL 60 SECOND, et) + INTERVAL 75 SECOND <= stream_time AS is_late
FROM oet"""

LATE_ORDER_REPORT = f"""WITH {_ORDERS_ET}
SELECT order_type, location_id, count(*) AS orders,
  count(*) FILTER (WHERE time_bucket(INTERVAL 60 SECOND, et) + INTERVAL 75 SECOND <= stream_time) AS late_orders,
  max((epoch_us(stream_time) - epoch_us(et)) // 1000) AS max_delay_ms
FROM oet GROUP BY ALL"""


def _window_view(size_s: int, grace_s: int, by: str, closed: bool, extra: str = "") -> str:
    close = (
        f"WHERE window_start + INTERVAL {size_s + grace_s} SECOND <= (SELECT max(et) FROM oet)" if closed else ""
    )
    return f"""WITH {_ORDERS_ET},
w AS (SELECT *, time_bucket(INTERVAL {size_s} SECOND, et) AS window_start FROM oet),
c AS (SELECT * FROM w WHERE window_start + INTERVAL {size_s + grace_s} SECOND > stream_time),
t AS (SELECT {by}, window_start, window_start + INTERVAL {size_s} SECOND AS window_end,
             count(*) AS order_count, sum(final_amount) AS revenue{extra}
      FROM c GROUP BY ALL)
SELECT * FROM t {close}"""


STORE_WINDOW_COUNTS = f"""SELECT order_type, location_id, window_start, window_end, order_count
FROM ({_window_view(15, 0, "order_type, location_id", True)})"""

STORE_WINDOW_COUNTS_GRACE = f"""SELECT order_type, location_id, window_start, window_end, order_count
FROM ({_window_view(60, 15, "order_type, location_id", True)})"""

WINDOW_COUNTS_ALL_TYPES = f"""SELECT location_id, order_count, order_type, window_start, window_end
FROM ({_window_view(60, 15, "order_type, location_id", False)})"""

WINDOW_COUNTS_BY_TYPE = f"""SELECT location_id, order_count, order_type, window_start, window_end
FROM ({_window_view(60, 15, "order_type, location_id", False)}) WHERE order_type = 'GENERAL'"""

WINDOW_COUNTS_BETWEEN = f"""SELECT location_id, order_count, order_type, window_start, window_end
FROM ({_window_view(60, 15, "order_type, location_id", False)})
WHERE window_start BETWEEN TIMESTAMP '2026-05-05 00:00:00' AND TIMESTAMP '2026-05-05 06:00:00'"""

WINDOW_REVENUE_BY_TYPE = f"""SELECT location_id, order_type, order_count, revenue, window_start, window_end
FROM ({_window_view(15, 0, "order_type, location_id", False)}) WHERE order_type = 'GENERAL'"""

UNWINDOW_KEY = f"""SELECT order_type, location_id, order_count FROM ({STORE_WINDOW_COUNTS})"""

TUMBLING_AGGREGATE = f"""SELECT location_id, window_start, window_end, order_count, revenue
FROM ({_window_view(3600, 0, "location_id", False)})"""

SUPPRESS_UNTIL_CLOSE = f"""SELECT location_id, window_start, window_end, order_count, revenue
FROM ({_window_view(3600, 0, "location_id", True)})"""

STORE_WINDOW_REVENUE = f"""WITH {_ORDERS_ET}, {_STORES},
w AS (SELECT *, time_bucket(INTERVAL 15 SECOND, et) AS window_start FROM oet),
c AS (SELECT * FROM w WHERE window_start + INTERVAL 15 SECOND > stream_time),
t AS (SELECT order_type, location_id, window_start, window_start + INTERVAL 15 SECOND AS window_end,
             count(*) AS order_count, sum(final_amount) AS revenue,
             arg_max(ts, (epoch_us(ts), part_no, log_offset)) AS last_ts
      FROM c GROUP BY ALL),
m AS (
  SELECT t.*, s.deleted, s.address_line1, s.city, s.state, s.zip, s.contact_num,
         row_number() OVER (PARTITION BY t.order_type, t.location_id, t.window_start
                            ORDER BY s.ts DESC, s.part_no DESC, s.log_offset DESC) AS rn
  FROM t JOIN sch s ON s.key = t.location_id AND s.ts <= t.last_ts
)
SELECT order_type, location_id, window_start, window_end, order_count, revenue,
       address_line1, city, state, zip, contact_num
FROM m WHERE rn = 1 AND NOT deleted"""


def _stream_table(inner: bool) -> str:
    keep = "WHERE rn = 1 AND NOT deleted" if inner else "WHERE rn = 1"
    vals = "city, state, contact_num" if inner else (
        "CASE WHEN NOT deleted THEN city END AS city, CASE WHEN NOT deleted THEN state END AS state, "
        "CASE WHEN NOT deleted THEN contact_num END AS contact_num"
    )
    return f"""WITH {_ORDERS_ET}, {_STORES},
m AS (
  SELECT o.part_no, o.log_offset, o.location_id, o.order_type, o.final_amount, o.et AS event_time,
         s.deleted, s.city, s.state, s.contact_num,
         row_number() OVER (PARTITION BY o.part_no, o.log_offset
                            ORDER BY s.ts DESC NULLS LAST, s.part_no DESC, s.log_offset DESC) AS rn
  FROM oet o LEFT JOIN sch s ON s.key = o.location_id AND s.ts <= o.et
)
SELECT part_no, log_offset, location_id, order_type, final_amount, event_time, {vals} FROM m {keep}"""


STREAM_TABLE_JOIN = _stream_table(True)
STREAM_TABLE_LEFT_JOIN = _stream_table(False)

STREAM_GLOBAL_JOIN = f"""WITH {_ORDERS}, {_STORES}
SELECT a.part_no, a.log_offset, a.location_id, a.order_type, a.final_amount, s.city, s.state, s.zip
FROM acc a JOIN snap s ON a.location_id = s.key"""


def _sessions(gap_s: int) -> str:
    return f"""WITH {_ORDERS_ET},
g AS (SELECT location_id, et, part_no, log_offset,
        CASE WHEN lag(et) OVER (PARTITION BY location_id ORDER BY et, part_no, log_offset) IS NULL
               OR et - lag(et) OVER (PARTITION BY location_id ORDER BY et, part_no, log_offset) > INTERVAL {gap_s} SECOND
             THEN 1 ELSE 0 END AS new_session
      FROM oet),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY location_id ORDER BY et, part_no, log_offset
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)"""


SESSION_COUNT = _sessions(300) + """
SELECT location_id, min(et) AS session_start, max(et) AS session_end, count(*) AS order_count
FROM s GROUP BY location_id, sid"""

SUPPRESS_TIME_LIMIT = _sessions(60) + """,
b AS (SELECT location_id, sid, max(et) AS emitted_at, count(*) AS n FROM s GROUP BY location_id, sid)
SELECT location_id, emitted_at, sum(n) OVER (PARTITION BY location_id ORDER BY sid) AS order_count FROM b"""

# ------------------------------------------------------------------ word topics

_WORDS = """
wrec AS (
  SELECT topic, part_no, log_offset, any_value(key) AS key, any_value(value) AS value, any_value(ts)::TIMESTAMP AS ts
  FROM word_log GROUP BY topic, part_no, log_offset
),
ws AS (SELECT * FROM wrec WHERE topic = 'words' AND key IS NOT NULL AND value IS NOT NULL),
wst AS (SELECT *, max(ts) OVER (PARTITION BY part_no ORDER BY log_offset ROWS UNBOUNDED PRECEDING) AS stream_time FROM ws)"""

COUNT_BY_KEY = f"""WITH {_WORDS} SELECT key, count(*) AS count FROM ws GROUP BY key"""

GROUP_BY_EXPR = f"""WITH {_WORDS}
SELECT value AS word, count(*) AS count FROM wrec WHERE topic = 'words' AND value IS NOT NULL GROUP BY value"""

DISTINCT_VALUES_BY_KEY = f"""WITH {_WORDS}
SELECT key, list_sort(list_distinct(list(value))) AS words, count(*) AS running_count FROM ws GROUP BY key"""

REDUCE_BY_KEY = f"""WITH {_WORDS}
SELECT key, CASE WHEN count(*) = 1 THEN any_value(value)
                 ELSE string_agg(upper(value), ':::' ORDER BY ts, part_no, log_offset) END AS reduced
FROM ws GROUP BY key"""

TUMBLING_COUNT = f"""WITH {_WORDS},
w AS (SELECT *, time_bucket(INTERVAL 5 SECOND, ts) AS window_start FROM wst)
SELECT key, window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS count
FROM w WHERE window_start + INTERVAL 5 SECOND > stream_time
GROUP BY ALL HAVING window_start + INTERVAL 5 SECOND <= (SELECT max(ts) FROM ws)"""

HOPPING_COUNT = f"""WITH {_WORDS},
w AS (SELECT wst.*, make_timestamp(s * 1000000) AS window_start
      FROM wst, LATERAL (SELECT unnest(range(
          (floor((epoch_ms(ts) - 5000) / 3000.0)::BIGINT + 1) * 3,
          floor(epoch_ms(ts) / 3000.0)::BIGINT * 3 + 1, 3)) AS s))
SELECT key, window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS count
FROM w WHERE window_start + INTERVAL 5 SECOND > stream_time
GROUP BY ALL HAVING window_start + INTERVAL 5 SECOND <= (SELECT max(ts) FROM ws)"""

SLIDING_COUNT = f"""WITH {_WORDS},
c AS (SELECT key, epoch_ms(ts) AS t FROM wst WHERE ts + INTERVAL 5 SECOND >= stream_time),
wins AS (
  SELECT DISTINCT key, t - 5000 AS s FROM c
  UNION
  SELECT DISTINCT a.key, a.t + 1 AS s FROM c a
  WHERE EXISTS (SELECT 1 FROM c b WHERE b.key = a.key AND b.t BETWEEN a.t + 1 AND a.t + 5001)
)
SELECT w.key, make_timestamp(w.s * 1000) AS window_start, make_timestamp((w.s + 5000) * 1000) AS window_end,
       count(*) AS count
FROM wins w JOIN c ON c.key = w.key AND c.t BETWEEN w.s AND w.s + 5000
WHERE make_timestamp((w.s + 5000) * 1000) < (SELECT max(ts) FROM ws)
GROUP BY ALL"""


def _ab_join(kind: str) -> str:
    base = f"""WITH {_WORDS},
l AS (SELECT * FROM wrec WHERE topic = 'abbreviations' AND key IS NOT NULL AND value IS NOT NULL),
r AS (SELECT * FROM wrec WHERE topic = 'descriptions' AND key IS NOT NULL AND value IS NOT NULL)
SELECT l.part_no AS left_part_no, l.log_offset AS left_log_offset, r.part_no AS right_part_no,
       r.log_offset AS right_log_offset, coalesce(l.key, r.key) AS key, l.value AS abbreviation,
       r.value AS description, greatest(l.ts, r.ts) AS joined_ts
FROM l {kind} JOIN r ON l.key = r.key AND abs(epoch_us(l.ts) - epoch_us(r.ts)) <= 5000000"""
    return base


STREAM_STREAM_JOIN = _ab_join("INNER")
STREAM_STREAM_LEFT_JOIN = _ab_join("LEFT")
STREAM_STREAM_OUTER_JOIN = _ab_join("FULL OUTER")

_WORD_TABLES = _WORDS + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY ts DESC, part_no DESC, log_offset DESC) AS rn
    FROM wrec WHERE key IS NOT NULL) WHERE rn = 1
)"""

TABLE_TABLE_JOIN = f"""WITH {_WORD_TABLES}
SELECT a.key, a.value AS abbreviation, d.value AS description
FROM latest a JOIN latest d ON a.key = d.key
WHERE a.topic = 'abbreviations' AND d.topic = 'descriptions' AND a.value IS NOT NULL AND d.value IS NOT NULL"""

LATEST_LONG_WORDS = f"""WITH {_WORD_TABLES}
SELECT key, value AS word FROM latest
WHERE topic = 'words' AND value IS NOT NULL
  AND length(value) + length(regexp_replace(value, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) > 2"""

TABLE_TABLE_JOIN_CHANGELOG = f"""WITH {_WORDS},
m AS (
  SELECT *, CASE WHEN topic = 'abbreviations' THEN 0 ELSE 1 END AS rk
  FROM wrec WHERE topic IN ('abbreviations', 'descriptions') AND key IS NOT NULL
),
o AS (
  SELECT *,
    row_number() OVER w AS seq,
    sum(CASE WHEN topic = 'abbreviations' THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS na,
    sum(CASE WHEN topic = 'descriptions' THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS nd
  FROM m WINDOW w AS (PARTITION BY key ORDER BY ts, part_no, log_offset, rk)
),
cur AS (
  SELECT o.*,
    (SELECT x.value FROM o x WHERE x.key = o.key AND x.topic = 'abbreviations' AND x.seq <= o.seq ORDER BY x.seq DESC LIMIT 1) AS a,
    (SELECT x.value FROM o x WHERE x.key = o.key AND x.topic = 'descriptions' AND x.seq <= o.seq ORDER BY x.seq DESC LIMIT 1) AS d
  FROM o
),
lv AS (
  SELECT *, a IS NOT NULL AND d IS NOT NULL AS live,
    coalesce(lag(a IS NOT NULL AND d IS NOT NULL) OVER (PARTITION BY key ORDER BY seq), false) AS was_live
  FROM cur
)
SELECT topic, part_no, log_offset, key, NOT live AS deleted,
       CASE WHEN live THEN a END AS abbreviation, CASE WHEN live THEN d END AS description
FROM lv WHERE live OR was_live"""

# ------------------------------------------------------------------ purchases

_ELECTRONIC = """
erec AS (
  SELECT part_no, log_offset, any_value(key) AS key, any_value(order_id) AS order_id,
         any_value(electronic_id) AS electronic_id, any_value(user_id) AS user_id,
         any_value(price) AS price, any_value(time) AS time, any_value(ts)::TIMESTAMP AS ts
  FROM electronic_orders GROUP BY part_no, log_offset
),
eacc AS (
  SELECT part_no, log_offset, key, order_id, electronic_id, user_id, coalesce(price, 0.0) AS price, time,
         make_timestamp(time * 1000) AS event_time, ts
  FROM erec WHERE order_id IS NOT NULL AND electronic_id IS NOT NULL AND user_id IS NOT NULL AND time IS NOT NULL
)"""

INGEST_ELECTRONIC_ORDERS = f"""WITH {_ELECTRONIC} SELECT * FROM eacc"""

EVENT_TIME_EPOCH = f"""WITH {_ELECTRONIC} SELECT part_no, log_offset, key, event_time, ts FROM eacc"""

SUM_BY_KEY = f"""WITH {_ELECTRONIC} SELECT key, sum(price) AS total FROM eacc WHERE key IS NOT NULL GROUP BY key"""

KEYED_STATE_TOTAL = f"""WITH {_ELECTRONIC}
SELECT part_no, key, sum(price) AS total FROM eacc WHERE key IS NOT NULL GROUP BY ALL"""

RUNNING_PRICE_TOTAL = f"""WITH {_ELECTRONIC}
SELECT part_no, log_offset, key,
       sum(price) OVER (PARTITION BY key ORDER BY ts, part_no, log_offset ROWS UNBOUNDED PRECEDING) AS running_total
FROM eacc WHERE key IS NOT NULL"""

TIMESTAMP_POLICY = f"""WITH {_ELECTRONIC}
SELECT part_no, log_offset, key, make_timestamp(time * 1000) AS chosen_time FROM erec WHERE time >= 0"""

HOURLY_PRICE_UPDATES = f"""WITH {_ELECTRONIC},
s AS (SELECT *, max(event_time) OVER (PARTITION BY part_no ORDER BY log_offset ROWS UNBOUNDED PRECEDING) AS st,
             time_bucket(INTERVAL 1 HOUR, event_time) AS window_start FROM eacc)
SELECT key, window_start, window_start + INTERVAL 1 HOUR AS window_end, sum(price) AS total
FROM s WHERE window_start + INTERVAL 1 HOUR > st AND key IS NOT NULL GROUP BY ALL"""

HOURLY_PRICE_FINAL = f"""WITH {_ELECTRONIC},
s AS (SELECT *, max(ts) OVER (PARTITION BY part_no ORDER BY log_offset ROWS UNBOUNDED PRECEDING) AS st,
             time_bucket(INTERVAL 1 HOUR, ts) AS window_start FROM eacc)
SELECT key, window_start, sum(price) AS total
FROM s WHERE window_start + INTERVAL 65 MINUTE > st AND key IS NOT NULL
  AND window_start + INTERVAL 65 MINUTE <= (SELECT max(ts) FROM eacc)
GROUP BY ALL"""

USER_TABLE = """WITH u AS (
  SELECT part_no, log_offset, any_value(key) AS key, any_value(value) AS value, any_value(ts) AS ts
  FROM user_profiles GROUP BY part_no, log_offset
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, part_no DESC, log_offset DESC) AS rn
                 FROM u WHERE key IS NOT NULL) WHERE rn = 1
)
SELECT key, value.name AS name, value.address AS address, value.user_id AS user_id FROM l WHERE value IS NOT NULL"""

PROCESSOR_PRICE_SNAPSHOTS = f"""WITH {_ELECTRONIC},
s AS (SELECT *, max(ts) OVER (PARTITION BY part_no ORDER BY log_offset ROWS UNBOUNDED PRECEDING) AS st FROM eacc),
iv AS (SELECT *, floor(epoch_us(st) / 30000000)::BIGINT AS iv FROM s),
ticks AS (SELECT part_no, iv, min(log_offset) AS tick_offset, min(st) AS tick_time FROM iv GROUP BY ALL),
keys AS (SELECT part_no, key, min(log_offset) AS first_off FROM eacc WHERE key IS NOT NULL GROUP BY ALL)
SELECT t.part_no, t.tick_time, k.key,
       (SELECT coalesce(sum(price), 0.0) FROM eacc e
        WHERE e.part_no = t.part_no AND e.key = k.key AND e.log_offset <= t.tick_offset) AS total
FROM ticks t JOIN keys k ON k.part_no = t.part_no AND k.first_off <= t.tick_offset"""

# ------------------------------------------------------------------ messages and order numbers

MERGE_STREAMS = """SELECT source_topic, part_no, log_offset, any_value(key) AS key, any_value(payload) AS payload,
       any_value(ts)::TIMESTAMP AS ts
FROM message_log GROUP BY source_topic, part_no, log_offset"""

STREAM_SOURCE = """SELECT part_no, log_offset, any_value(key) AS key, any_value(payload) AS payload, any_value(ts)::TIMESTAMP AS ts
FROM order_log GROUP BY part_no, log_offset"""

SINK_GUARD = f"""SELECT part_no, log_offset, octet_length(encode(payload))::INTEGER AS payload_bytes
FROM ({STREAM_SOURCE}) WHERE payload IS NOT NULL AND octet_length(encode(payload)) <= 8192"""

TAP = f"""SELECT 'orders_in' AS label, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE payload IS NULL) AS null_payloads
FROM ({STREAM_SOURCE})"""
