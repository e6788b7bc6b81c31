"""Small hand-built topic tables with known answers: window edges, grace, joins, tables, folds.

Each test lands a few records as topic tables in a fresh folder and runs the
same jobs that run on the full tables.  Record contents are made up for the
tests.
"""

import datetime as dt
import json
import tempfile

import pytest

from tidemark.plans import messages, orders, purchases, words
from tidemark.sources.topics import SCHEMAS

UTC = dt.timezone.utc
H = dt.datetime(2026, 5, 4, 10, 0, 0, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return H + dt.timedelta(seconds=seconds)


def land(spark, tables: dict) -> str:
    """Write the given rows as topic tables into a new folder; missing topics are empty."""
    base = tempfile.mkdtemp(prefix="tidemark-case-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def order(oid, store, otype, amount, local_time, items=None, spelling="new", **extra):
    body = {"orderId": oid, "locationId": store, "finalAmount": amount, "orderType": otype}
    li = items if items is not None else [{"item": "Desk lamp", "count": 3, "amount": 41.70}]
    if spelling == "new":
        body.update(orderLineItems=li, orderedDateTime=local_time)
    else:
        body.update(orderLineItemList=li, orderDateTime=local_time)
    body.update(extra)
    return json.dumps(body)


def store(loc, city="City1", state="TX"):
    return json.dumps({"locationId": loc, "address": {"addressLine1": "1234 Street 1 ", "addressLine2": "",
                                                      "city": city, "state": state, "zip": "12345"},
                       "contactNum": "1234567890"})


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


# ---------------------------------------------------------------- orders

def test_order_counts_and_revenue_double_on_repeat(spark):
    o1 = order(12345, "store_1234", "GENERAL", 27.00, "2023-02-21T21:25:01")
    o2 = order(54321, "store_1234", "RESTAURANT", 15.00, "2023-02-21T21:25:01")
    ts = dt.datetime(2023, 2, 22, 3, 25, 1, tzinfo=UTC)
    base = land(spark, {
        "order_log": [
            (0, 0, "12345", o1, ts), (0, 1, "54321", o2, ts),
            (0, 2, "12345", o1, ts), (0, 3, "54321", o2, ts),
            (0, 3, "54321", o2, ts),  # an exact copy of a record counts once
        ],
        "store_log": [(0, 0, "store_1234", store("store_1234"), ts - dt.timedelta(days=1))],
    })
    got = rows(orders.store_revenue(spark, base), "order_type", "location_id", "order_count", "revenue", "city")
    assert [(t, loc, n, float(r), c) for t, loc, n, r, c in got] == [
        ("GENERAL", "store_1234", 2, 54.0, "City1"), ("RESTAURANT", "store_1234", 2, 30.0, "City1")]
    w = orders.window_revenue_view(spark, base)
    starts = {r.window_start.astimezone(UTC) for r in w.collect()}
    assert starts == {dt.datetime(2023, 2, 22, 3, 25, 0, tzinfo=UTC)}


def test_decode_rejects_and_accepts(spark):
    good_old = order(1, "s1", "GENERAL", 10, "2026-05-04T04:00:00", spelling="old")
    payloads = {
        0: good_old,
        1: order(2, "s1", "GENERAL", "12.50", "2026-05-04T04:00:00"),  # amount as text
        2: order(3, "s1", "general", 10, "2026-05-04T04:00:00"),  # type case matters
        3: order(4, "s1", "CATERING", 10, "2026-05-04T04:00:00"),
        4: '{"orderId": 5, "locationId": "s1"',  # truncated
        5: "",
        6: None,
        7: "[" + good_old + "]",
        8: order(9, None, "GENERAL", 10, "2026-05-04T04:00:00"),
        9: order(10, "s1", "RESTAURANT", None, "2026-05-04T04:00:00"),
        10: order(11, "s1 ", "RESTAURANT", 7.5, None, extra_field={"x": 1}),
        11: order(2**31, "s1", "GENERAL", 10, "2026-05-04T04:00:00"),
    }
    base = land(spark, {"order_log": [(0, k, str(k), v, at(k)) for k, v in payloads.items()]})
    acc = {r.log_offset: r for r in orders.ingest_orders(spark, base).collect()}
    assert sorted(acc) == [0, 10]
    assert acc[0].event_time.astimezone(UTC) == dt.datetime(2026, 5, 4, 10, 0, tzinfo=UTC)
    assert acc[10].location_id == "s1 " and acc[10].event_time is None
    rej = {r.log_offset: r.reason for r in orders.order_rejects(spark, base).collect()}
    assert rej == {1: "invalid_field", 2: "invalid_field", 3: "invalid_field", 4: "malformed_json",
                   5: "malformed_json", 6: "null_payload", 7: "invalid_field", 8: "invalid_field",
                   9: "invalid_field", 11: "invalid_field"}


def test_grace_window_drops_and_open_windows(spark):
    # Arrival order 10, 70, 58, 75, 59 s: 58 counts, 75 closes [0,60), 59 is dropped.
    arrivals = [10, 70, 58, 75, 59]
    recs = []
    for off, s in enumerate(arrivals):
        local = (at(s) - dt.timedelta(hours=6)).replace(tzinfo=None).isoformat(timespec="milliseconds")
        recs.append((0, off, str(off), order(off, "s1", "GENERAL", 1, local), at(s)))
    base = land(spark, {"order_log": recs})
    final = rows(orders.store_window_counts_grace(spark, base), "window_start", "order_count")
    assert [(s.astimezone(UTC), n) for s, n in final] == [(at(0), 2)]
    view = rows(orders.window_count_view(spark, base), "window_start", "order_count")
    assert [(s.astimezone(UTC), n) for s, n in view] == [(at(0), 2), (at(60), 2)]
    late = {r.log_offset: (r.is_late, r.delay_ms) for r in orders.late_records(spark, base).collect()}
    assert late[4] == (True, 16000) and late[2] == (False, 12000)


def test_stream_table_join_sees_value_current_at_event_time(spark):
    ev = []
    for off, s in enumerate([5, 10, 25, 35]):
        local = (at(s) - dt.timedelta(hours=6)).replace(tzinfo=None).isoformat()
        ev.append((0, off, str(off), order(off, "s1", "GENERAL", 1, local), at(s)))
    base = land(spark, {
        "order_log": ev,
        "store_log": [(0, 0, "s1", store("s1", city="v1"), at(10)), (0, 1, "s1", store("s1", city="v2"), at(20)),
                      (0, 2, "s1", None, at(30)), (0, 3, "s1", '{"locationId": "s1", "address": "text"}', at(31))],
    })
    left = {r.log_offset: r.city for r in orders.stream_table_left_join(spark, base).collect()}
    assert left == {0: None, 1: "v1", 2: "v2", 3: None}
    inner = {r.log_offset: r.city for r in orders.stream_table_join(spark, base).collect()}
    assert inner == {1: "v1", 2: "v2"}
    assert orders.store_snapshot(spark, base).count() == 0  # deleted; the invalid record changes nothing


def test_sessions_join_at_exactly_the_gap(spark):
    secs = [0, 300, 601, 602, 1000]
    recs = []
    for off, s in enumerate(secs):
        local = (at(s) - dt.timedelta(hours=6)).replace(tzinfo=None).isoformat()
        recs.append((0, off, str(off), order(off, "s1", "GENERAL", 1, local), at(s)))
    base = land(spark, {"order_log": recs})
    got = [(a.astimezone(UTC), b.astimezone(UTC), n)
           for a, b, n in rows(orders.session_count(spark, base), "session_start", "session_end", "order_count")]
    assert got == [(at(0), at(300), 2), (at(601), at(602), 2), (at(1000), at(1000), 1)]
    quiet = rows(purchases_free_suppress(spark, base), "emitted_at", "order_count")
    assert [(e.astimezone(UTC), n) for e, n in quiet] == [(at(0), 1), (at(300), 2), (at(602), 4), (at(1000), 5)]


def purchases_free_suppress(spark, base):
    return orders.suppress_time_limit(spark, base)


def test_partition_time_fallback(spark):
    recs = [
        (0, 0, "a", order(1, "s1", "GENERAL", 1, None), at(0)),  # nothing earlier: dropped
        (0, 1, "b", order(2, "s1", "GENERAL", 1, "2026-05-04T04:00:10"), at(10)),
        (0, 2, "c", order(3, "s1", "GENERAL", 1, None), at(11)),
        (1, 0, "d", order(4, "s1", "GENERAL", 1, None), at(12)),  # other partition: dropped
    ]
    base = land(spark, {"order_log": recs})
    got = {(r.part_no, r.log_offset): (r.event_time.astimezone(UTC), r.source) for r in orders.event_time_local(spark, base).collect()}
    assert got == {(0, 1): (at(10), "payload"), (0, 2): (at(10), "partition")}


# ---------------------------------------------------------------- words

def _words(pairs, topic="words", start=0.0, step=1.0, part=0):
    return [(topic, part, i, k, v, at(start + i * step)) for i, (k, v) in enumerate(pairs)]


def test_word_aggregates(spark):
    pairs = [("P", "plum"), ("Q", "quince"), ("P", "pear"), ("P", "plum"), ("q", "ß"), (" P", "x"), (None, "plum"), ("R", None), ("Q", "fig")]
    base = land(spark, {"word_log": _words(pairs)})
    counts = dict(rows(words.count_by_key(spark, base), "key", "count"))
    assert counts == {"P": 3, "Q": 2, "q": 1, " P": 1}
    per_word = dict(rows(words.group_by_expr(spark, base), "word", "count"))
    assert per_word["plum"] == 3 and per_word["fig"] == 1
    red = dict(rows(words.reduce_by_key(spark, base), "key", "reduced"))
    assert red == {"P": "PLUM:::PEAR:::PLUM", "Q": "QUINCE:::FIG", "q": "ß", " P": "x"}
    sets = {k: (tuple(w), n) for k, w, n in rows(words.distinct_values_by_key(spark, base), "key", "words", "running_count")}
    assert sets["P"] == (("pear", "plum"), 3)


def test_word_table_and_long_words(spark):
    recs = _words([("G", "grape"), ("H", "hazel"), ("G", "gooseberry"), ("H", "ha"), ("I", "ivy"), ("J", "juniper"), ("J", None), ("E", "\U0001F600a")])
    base = land(spark, {"word_log": recs})
    assert dict(rows(words.latest_long_words(spark, base), "key", "word")) == {"G": "gooseberry", "I": "ivy", "E": "\U0001F600a"}


@pytest.fixture(scope="module")
def ten_events(spark):
    return land(spark, {"word_log": _words([("K", f"w{i}") for i in range(10)])})


def test_tumbling_and_hopping_windows(spark, ten_events):
    tum = [(s.astimezone(UTC), n) for s, n in rows(words.tumbling_count(spark, ten_events), "window_start", "count")]
    assert tum == [(at(0), 5)]
    hop = [(s.astimezone(UTC), n) for s, n in rows(words.hopping_count(spark, ten_events), "window_start", "count")]
    assert hop == [(at(-3), 2), (at(0), 5), (at(3), 5)]


def test_sliding_windows(spark, ten_events):
    out = rows(words.sliding_count(spark, ten_events), "window_start", "window_end", "count")
    got = {round((s.astimezone(UTC) - H).total_seconds() * 1000): n for s, e, n in out}
    expect = {-5000: 1, -4000: 2, -3000: 3, -2000: 4, -1000: 5, 0: 6, 1000: 6, 2000: 6, 3000: 6,
              1: 5, 1001: 5, 2001: 5, 3001: 5}
    # Windows ending at or after the last event (9 s) are still open: [4 s, 9 s], [4.001 s, 9.001 s]
    # and the later ones [5.001 s, 10.001 s] to [8.001 s, 13.001 s].
    assert got == expect


def test_interval_join_bounds(spark):
    left = [("abbreviations", 0, 0, "A", "A is for", at(10))]
    right = [("descriptions", 0, i + 1, "A", f"d{t}", at(t)) for i, t in enumerate([4.999, 5, 15, 15.001])]
    right.append(("descriptions", 0, 9, "a", "lower", at(10)))
    base = land(spark, {"word_log": left + right})
    inner = rows(words.stream_stream_join(spark, base), "right_log_offset", "description")
    assert inner == [(2, "d5"), (3, "d15")]
    outer = words.stream_stream_outer_join(spark, base)
    assert outer.count() == 2 + 3  # two pairs, three unmatched right records


def test_table_join_changelog(spark):
    recs = [("abbreviations", 0, 0, "A", "Apple", at(1)), ("descriptions", 0, 1, "A", "A desc", at(2)),
            ("abbreviations", 0, 2, "A", "Avocado", at(3)), ("descriptions", 0, 3, "A", None, at(4)),
            ("descriptions", 0, 4, "A", "A again", at(5))]
    base = land(spark, {"word_log": recs})
    ch = rows(words.table_table_join_changelog(spark, base), "log_offset", "deleted", "abbreviation", "description")
    assert ch == [(1, False, "Apple", "A desc"), (2, False, "Avocado", "A desc"), (3, True, None, None),
                  (4, False, "Avocado", "A again")]
    assert rows(words.table_table_join(spark, base), "key", "abbreviation", "description") == [("A", "Avocado", "A again")]


# ---------------------------------------------------------------- order numbers and messages


def test_uppercase_messages(spark):
    # Made-up greetings covering case mappings that change length and a failing message.
    msgs = [{"message": "Good Morning", "timeStamp": "2026-05-04T04:00:00"},
            {"message": "Straße ǆ", "timeStamp": None},
            {"message": "Transient Error", "timeStamp": "2026-05-04T04:00:01.5"},
            {"message": None, "timeStamp": None}]
    recs = [("messages_en", 0, i, None, json.dumps(m, ensure_ascii=False), at(i)) for i, m in enumerate(msgs)]
    recs += [("messages_es", 0, 0, "k", '{"message": "Hola"', at(9)), ("messages_es", 0, 1, "k", None, at(9))]
    base = land(spark, {"message_log": recs})
    got = {(r.source_topic, r.log_offset): r.message_upper for r in messages.uppercase_messages(spark, base).collect()}
    assert got == {("messages_en", 0): "GOOD MORNING", ("messages_en", 1): "STRASSE Ǆ",
                   ("messages_en", 2): None, ("messages_en", 3): None}


# ---------------------------------------------------------------- purchases

def _elec(rows_):
    return [(p, off, k, f"eo-{off}", k, u, price, t, ts) for p, off, k, u, price, t, ts in rows_]


def test_running_total_follows_arrival(spark):
    recs = _elec([(0, i, "one", "u1", p, 5, at(0)) for i, p in enumerate([5.0, 15.0, 25.0])])
    base = land(spark, {"electronic_orders": recs})
    assert [t for _, t in rows(purchases.running_price_total(spark, base), "log_offset", "running_total")] == [5.0, 20.0, 45.0]


def test_hourly_totals(spark):
    prices = [12.50, 80.25, 7.10, 31.40, 9.99]
    mins = [0, 15, 30, 45, 63]
    recs = _elec([(0, i, "p", "u1", p, int(at(m * 60).timestamp() * 1000), at(m * 60)) for i, (p, m) in enumerate(zip(prices, mins))])
    base = land(spark, {"electronic_orders": recs})
    upd = {s.astimezone(UTC): round(t, 2) for s, t in rows(purchases.hourly_price_updates(spark, base), "window_start", "total")}
    assert upd == {at(0): 131.25, at(3600): 9.99}
    assert purchases.hourly_price_final(spark, base).count() == 0  # minute 63 is inside the grace
    recs.append(_elec([(0, 5, "p", "u1", 1.0, int(at(65 * 60).timestamp() * 1000), at(65 * 60))])[0])
    base2 = land(spark, {"electronic_orders": recs})
    fin = rows(purchases.hourly_price_final(spark, base2), "window_start", "total")
    assert [(s.astimezone(UTC), round(t, 2)) for s, t in fin] == [(at(0), 131.25)]


def test_periodic_snapshots(spark):
    prices = [12.50, 80.25, 7.10, 31.40]
    recs = _elec([(0, 0, "p", "u1", prices[0], 0, at(0)), (0, 1, "q", "u1", 7.0, 0, at(1))]
                 + [(0, i + 1, "p", "u1", p, 0, at(35 * i)) for i, p in enumerate(prices) if i > 0])
    recs = [r[:1] + (i,) + r[2:] for i, r in enumerate(recs)]
    base = land(spark, {"electronic_orders": recs})
    snap = rows(purchases.processor_price_snapshots(spark, base), "tick_time", "key", "total")
    got = [((t.astimezone(UTC) - H).total_seconds(), k, round(v, 2)) for t, k, v in snap]
    assert got == [(0.0, "p", 12.5), (35.0, "p", 92.75), (35.0, "q", 7.0), (70.0, "p", 99.85),
                   (70.0, "q", 7.0), (105.0, "p", 131.25), (105.0, "q", 7.0)]


def test_combined_orders_and_user_names(spark):
    apps = [(0, 0, "u1", "ao-1", "APL-1", "u1", 0, at(0)), (0, 1, "u2", "ao-2", "APL-2", "u2", 0, at(0)),
            (0, 2, None, "ao-3", "APL-3", None, 0, at(0))]
    elec = _elec([(0, 0, "E1", "u1", None, 0, at(1800)), (0, 1, "E2", "u2", 3.0, 0, at(1801)),
                  (0, 2, "E3", "u1", 1.0, 0, at(-1800))])
    users = [(0, 0, "u1", {"name": "Ann", "address": "x", "user_id": "u1"}, at(-10)),
             (0, 1, "u1", None, at(1800))]  # deleted exactly at the pair's time: the deletion wins the tie
    base = land(spark, {"appliance_orders": apps, "electronic_orders": elec, "user_profiles": users})
    got = rows(purchases.combined_orders(spark, base), "appliance_order_id", "electronic_order_id", "user_name")
    assert got == [("ao-1", "eo-0", ""), ("ao-1", "eo-2", "Ann")]
