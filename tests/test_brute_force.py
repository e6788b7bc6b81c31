"""Jobs without a SQL statement, checked against plain-Python computations or round trips.

Each test reads the same sf0.01 topic tables with pandas, computes the
expected rows record by record, and compares them with the Spark job.
"""

import datetime as dt
import json
import os
import struct
import unicodedata
import zoneinfo
from decimal import Decimal

import pandas as pd
import pytest

from tidemark.plans import messages, orders, purchases, queries


def _table(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _distinct(df, cols):
    return df.drop_duplicates(subset=cols)


def _parse_long(text):
    """Optional sign, then decimal digits of any script, within 64 bits."""
    if text is None or text == "":
        return None
    body = text[1:] if text[0] in "+-" else text
    if not body or not all(unicodedata.category(c) == "Nd" for c in body):
        return None
    n = int(text[0] + "".join(str(unicodedata.decimal(c)) for c in body)) if text[0] in "+-" else int(
        "".join(str(unicodedata.decimal(c)) for c in body))
    return n if -(2**63) <= n < 2**63 else None


def _after_dash(v):
    if v is None or "-" not in v:
        return None
    return v.split("-", 1)[1]


@pytest.fixture(scope="module")
def numbers(sf001):
    return _distinct(_table(sf001, "order_number_log"), ["part_no", "log_offset"])


def test_uppercase_messages(spark, sf001):
    m = _distinct(_table(sf001, "message_log"), ["source_topic", "part_no", "log_offset"])
    want = []
    for r in m.itertuples():
        try:
            o = json.loads(r.payload) if r.payload else None
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        msg, t = o.get("message"), o.get("timeStamp")
        if msg is not None and not isinstance(msg, str):
            continue
        if t is not None:
            try:
                t = dt.datetime.fromisoformat(t)
            except (TypeError, ValueError):
                continue
        upper = None if msg is None or msg == "Transient Error" else msg.upper()
        want.append((r.source_topic, r.part_no, r.log_offset, r.key, upper, t))
    got = [tuple(x) for x in messages.uppercase_messages(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_table_map_values(spark, sf001):
    got = orders.table_map_values(spark, sf001).collect()
    changes = {(r.part_no, r.log_offset): r for r in orders.store_changelog(spark, sf001).collect()}
    assert len(got) == len(changes)
    for r in got:
        c = changes[(r.part_no, r.log_offset)]
        assert r.deleted == c.deleted
        assert r.city_upper == (None if c.deleted or c.city is None else c.city.upper())


def test_window_bounds(spark, sf001):
    chicago = zoneinfo.ZoneInfo("America/Chicago")
    for r in queries.window_bounds(spark, sf001).collect():
        start = r.window_start.astimezone(dt.timezone.utc)
        assert r.start_central == start.astimezone(chicago).replace(tzinfo=None)
        end = r.window_end.astimezone(dt.timezone.utc)
        assert r.end_central == end.astimezone(chicago).replace(tzinfo=None)


def test_export_orders_json_round_trip(spark, sf001):
    ing = {(r.part_no, r.log_offset): r for r in orders.ingest_orders(spark, sf001).collect()}
    out = orders.export_orders_json(spark, sf001).collect()
    assert len(out) == len(ing)
    for r in out:
        o = ing[(r.part_no, r.log_offset)]
        p = json.loads(r.payload, parse_float=Decimal)
        assert set(p) == {"orderId", "locationId", "finalAmount", "orderType", "orderLineItems", "orderedDateTime"}
        assert r.key == o.location_id == p["locationId"] and p["orderId"] == o.order_id
        assert Decimal(p["finalAmount"]) == o.final_amount and p["orderType"] == o.order_type
        items = [(i["item"], i["count"], Decimal(i["amount"])) for i in p["orderLineItems"] or []]
        assert items == [(i["item"], i["count"], i["amount"]) for i in o.line_items or []]
        if o.event_time is None:
            assert p["orderedDateTime"] is None
        else:
            local = dt.datetime.fromisoformat(p["orderedDateTime"]).replace(tzinfo=dt.timezone(dt.timedelta(hours=-6)))
            assert local == o.event_time.astimezone(dt.timezone.utc)


def _read_long(buf, i):
    shift = result = 0
    while True:
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (result >> 1) ^ -(result & 1), i


def _read_string(buf, i):
    n, i = _read_long(buf, i)
    return buf[i:i + n].decode("utf-8"), i + n


def test_combined_orders_avro_round_trip(spark, sf001):
    ident = ["appliance_part_no", "appliance_log_offset", "electronic_part_no", "electronic_log_offset"]
    rows = purchases.export_combined_orders_avro(spark, sf001).collect()
    combined = {tuple(r[c] for c in ident): r for r in purchases.combined_orders(spark, sf001).collect()}
    assert len(rows) == len(combined)
    for r in rows:
        buf = bytes(r.value)
        assert buf[0] == 0 and struct.unpack(">I", buf[1:5])[0] == 1
        eo, i = _read_string(buf, 5)
        ao, i = _read_string(buf, i)
        aid, i = _read_string(buf, i)
        name, i = _read_string(buf, i)
        _, i = _read_long(buf, i)
        assert i == len(buf)
        c = combined[tuple(r[c] for c in ident)]
        assert (eo, ao, aid, name, r.key) == (c.electronic_order_id, c.appliance_order_id, c.appliance_id,
                                              c.user_name or "", c.user_id)


def test_combined_orders_brute_force(spark, sf001):
    a = _distinct(_table(sf001, "appliance_orders"), ["part_no", "log_offset"])
    a = a[a.user_id.notna()]
    e = {(r.part_no, r.log_offset): r for r in purchases.ingest_electronic_orders(spark, sf001).collect()}
    users = _distinct(_table(sf001, "user_profiles"), ["part_no", "log_offset"])
    users = users[users.key.notna()].sort_values(["ts", "part_no", "log_offset"])
    by_user = {}
    for r in users.itertuples():
        by_user.setdefault(r.key, []).append((r.ts, r.value))
    want = []
    for ar in a.itertuples():
        for (ep, eoff), er in e.items():
            if er.user_id != ar.user_id:
                continue
            ets = pd.Timestamp(er.ts).tz_convert("UTC") if pd.Timestamp(er.ts).tzinfo else pd.Timestamp(er.ts, tz="UTC")
            if abs((ets - ar.ts).total_seconds()) > 1800:
                continue
            pair_ts = max(ets, ar.ts)
            current = [v for t, v in by_user.get(ar.user_id, []) if t <= pair_ts]
            name = "" if not current or current[-1] is None else current[-1]["name"]
            want.append((ar.part_no, ar.log_offset, ep, eoff, name))
    got = [(r.appliance_part_no, r.appliance_log_offset, r.electronic_part_no, r.electronic_log_offset, r.user_name)
           for r in purchases.combined_orders(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    def snapshot(df):
        cols = [F.unix_micros(c.name).alias(c.name) if isinstance(c.dataType, T.TimestampType)
                else F.col(c.name).cast("string").alias(c.name) for c in df.schema]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    jobs = [orders.event_time_local, queries.window_bounds, orders.export_orders_json, queries.window_counts_between]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [snapshot(j(spark, sf001)) for j in jobs]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = [snapshot(j(spark, sf001)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
