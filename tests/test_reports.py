"""Reports over orders, stores and users against plain Python."""

import itertools
from collections import Counter, defaultdict
from decimal import Decimal

from tidemark.plans import orders, outputs, purchases


def test_items_bought_together(spark, sf0001):
    baskets = [{line["item"] for line in r.line_items or [] if line["item"] is not None} for r in orders.ingest_orders(spark, sf0001).select("line_items").collect()]
    baskets = [b for b in baskets if b]
    alone = Counter(item for b in baskets for item in b)
    pairs = Counter(pair for b in baskets for pair in itertools.combinations(sorted(b, key=str.encode), 2))
    want = {(a, b, alone[a], alone[b], n, round(n * len(baskets) / (alone[a] * alone[b]), 9)) for (a, b), n in pairs.items()}
    got = orders.items_bought_together(spark, sf0001).collect()
    assert len(got) == len(want) > 0 and {(*r[:5], round(r.lift, 9)) for r in got} == want


def test_store_history(spark, sf0001):
    changes = defaultdict(dict)
    for r in sorted(orders.store_changes(spark, sf0001).collect(), key=lambda r: (r.ts, r.part_no, r.log_offset)):
        changes[r.key][r.ts] = None if r.deleted else tuple(r[f] for f in orders.STORE_FIELDS)
    want = []
    for store, states in changes.items():
        now = None
        for ts, details in states.items():
            if details != now:
                if now is not None:
                    want[-1][2] = ts
                if details is not None:
                    want.append([store, ts, None, *details])
                now = details
    got = orders.store_history(spark, sf0001)
    assert sorted(map(list, got.collect()), key=repr) == sorted(want, key=repr) != []
    assert got.filter("valid_to is null").count() == orders.store_snapshot(spark, sf0001).count()


def test_corrected_windows(spark, sf0001):
    """In-time figures plus corrections are those of all orders."""
    published = {tuple(r)[:3]: r for r in orders.window_revenue_view(spark, sf0001).collect()}
    fixed = outputs.window_revenue_corrections(spark, sf0001).collect()
    assert fixed
    for r in fixed:
        old = published.pop((r.order_type, r.location_id, r.window_start), None)
        assert (r.published_count, r.published_revenue) == ((old.order_count, old.revenue) if old else (0, Decimal(0)))
    timed = orders.with_event_time(orders.ingest_orders(spark, sf0001))
    assert sum(r.complete_count for r in fixed) + sum(r.order_count for r in published.values()) == timed.count()


def test_customer_accounts(spark, sf0001):
    got = {r.user_id: r for r in outputs.customer_accounts(spark, sf0001).collect()}
    electronic = purchases.ingest_electronic_orders(spark, sf0001).collect()
    spent, times = Counter(), defaultdict(list)
    for r in electronic:
        spent[r.user_id] += r.price
        times[r.user_id].append(r.time)
    users = {r.key: r.name for r in purchases.user_table(spark, sf0001).collect()}
    assert set(users) | set(spent) <= set(got)
    assert all(abs(r.electronic_spend - spent[u]) < 1e-6 and r.name == users.get(u) and r.electronic_count == len(times.get(u, [])) for u, r in got.items())
    assert all(r.first_time <= min(times[u]) and r.last_time >= max(times[u]) for u, r in got.items() if u in times)
    assert sum(r.product_count for r in got.values()) == purchases.processed_orders(spark, sf0001).count()


def test_revenue_by_state(spark, sf0001):
    want = defaultdict(lambda: [set(), 0, Decimal(0)])
    for r in orders.store_revenue(spark, sf0001).collect():
        want[r.state][0].add(r.location_id)
        want[r.state][1] += r.order_count
        want[r.state][2] += r.revenue
    got = {r.state: (r.stores, r.order_count, r.revenue) for r in outputs.revenue_by_state(spark, sf0001).collect()}
    assert got == {state: (len(s), n, total) for state, (s, n, total) in want.items()} != {}
