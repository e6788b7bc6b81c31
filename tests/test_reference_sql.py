"""Every job with a reference statement in SQL returns exactly the rows DuckDB computes."""

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tidemark.plans import messages, orders, purchases, quality, queries, words
from tidemark.plans import reference_sql as R

CASES = {
    "ingest_orders": (orders.ingest_orders, R.INGEST_ORDERS, ()),
    "dead_letter": (quality.dead_letter, R.DEAD_LETTER, ()),
    "skip_corrupt": (quality.skip_corrupt, R.SKIP_CORRUPT, ()),
    "error_budget": (quality.error_budget, R.ERROR_BUDGET, ()),
    "store_snapshot": (orders.store_snapshot, R.STORE_SNAPSHOT, ()),
    "store_changelog": (orders.store_changelog, R.STORE_CHANGELOG, ()),
    "table_filter": (orders.table_filter, R.TABLE_FILTER, ()),
    "store_revenue": (orders.store_revenue, R.STORE_REVENUE, ()),
    "store_order_counts": (orders.store_order_counts, R.STORE_ORDER_COUNTS, ()),
    "revenue_all_types": (queries.revenue_all_types, R.REVENUE_ALL_TYPES, ()),
    "revenue_by_type": (queries.revenue_by_type, R.REVENUE_BY_TYPE, ()),
    "revenue_by_location": (queries.revenue_by_location, R.REVENUE_BY_LOCATION, ()),
    "revenue_by_key": (orders.revenue_by_key, R.REVENUE_BY_KEY, ()),
    "counts_all_types": (queries.counts_all_types, R.COUNTS_ALL_TYPES, ()),
    "counts_by_type": (queries.counts_by_type, R.COUNTS_BY_TYPE, ()),
    "count_by_location": (queries.count_by_location, R.COUNT_BY_LOCATION, ()),
    "materialize_order_views": (orders.count_view, R.MATERIALIZE_ORDER_VIEWS, ()),
    "stream_filter": (orders.stream_filter, R.STREAM_FILTER, ()),
    "select_key": (orders.select_key, R.SELECT_KEY, ()),
    "map_values": (orders.map_values, R.MAP_VALUES, ()),
    "route_revenue": (orders.route_revenue, R.ROUTE_REVENUE, ()),
    "split_branches": (orders.split_branches, R.SPLIT_BRANCHES, ()),
    "flat_map": (orders.flat_map, R.FLAT_MAP, ()),
    "order_line_item_totals": (orders.order_line_item_totals, R.ORDER_LINE_ITEM_TOTALS, ()),
    "event_time_local": (orders.event_time_local, R.EVENT_TIME_LOCAL, ()),
    "late_records": (orders.late_records, R.LATE_RECORDS, ()),
    "late_order_report": (orders.late_order_report, R.LATE_ORDER_REPORT, ()),
    "store_window_counts": (orders.store_window_counts, R.STORE_WINDOW_COUNTS, ()),
    "store_window_counts_grace": (orders.store_window_counts_grace, R.STORE_WINDOW_COUNTS_GRACE, ()),
    "window_counts_all_types": (queries.window_counts_all_types, R.WINDOW_COUNTS_ALL_TYPES, ()),
    "window_counts_by_type": (queries.window_counts_by_type, R.WINDOW_COUNTS_BY_TYPE, ()),
    "window_counts_between": (queries.window_counts_between, R.WINDOW_COUNTS_BETWEEN, ()),
    "window_revenue_by_type": (queries.window_revenue_by_type, R.WINDOW_REVENUE_BY_TYPE, ()),
    "unwindow_key": (queries.unwindow_key, R.UNWINDOW_KEY, ()),
    "tumbling_aggregate": (orders.tumbling_aggregate, R.TUMBLING_AGGREGATE, ()),
    "suppress_until_close": (orders.suppress_until_close, R.SUPPRESS_UNTIL_CLOSE, ()),
    "store_window_revenue": (orders.store_window_revenue, R.STORE_WINDOW_REVENUE, ()),
    "stream_table_join": (orders.stream_table_join, R.STREAM_TABLE_JOIN, ()),
    "stream_table_left_join": (orders.stream_table_left_join, R.STREAM_TABLE_LEFT_JOIN, ()),
    "stream_global_join": (orders.stream_global_join, R.STREAM_GLOBAL_JOIN, ()),
    "session_count": (orders.session_count, R.SESSION_COUNT, ()),
    "suppress_time_limit": (orders.suppress_time_limit, R.SUPPRESS_TIME_LIMIT, ()),
    "count_by_key": (words.count_by_key, R.COUNT_BY_KEY, ()),
    "group_by_expr": (words.group_by_expr, R.GROUP_BY_EXPR, ()),
    "distinct_values_by_key": (words.distinct_values_by_key, R.DISTINCT_VALUES_BY_KEY, ()),
    "reduce_by_key": (words.reduce_by_key, R.REDUCE_BY_KEY, ()),
    "tumbling_count": (words.tumbling_count, R.TUMBLING_COUNT, ()),
    "hopping_count": (words.hopping_count, R.HOPPING_COUNT, ()),
    "sliding_count": (words.sliding_count, R.SLIDING_COUNT, ()),
    "stream_stream_join": (words.stream_stream_join, R.STREAM_STREAM_JOIN, ()),
    "stream_stream_left_join": (words.stream_stream_left_join, R.STREAM_STREAM_LEFT_JOIN, ()),
    "stream_stream_outer_join": (words.stream_stream_outer_join, R.STREAM_STREAM_OUTER_JOIN, ()),
    "table_table_join": (words.table_table_join, R.TABLE_TABLE_JOIN, ()),
    "table_table_join_changelog": (words.table_table_join_changelog, R.TABLE_TABLE_JOIN_CHANGELOG, ()),
    "latest_long_words": (words.latest_long_words, R.LATEST_LONG_WORDS, ()),
    "ingest_electronic_orders": (purchases.ingest_electronic_orders, R.INGEST_ELECTRONIC_ORDERS, ()),
    "event_time_epoch": (purchases.event_time_epoch, R.EVENT_TIME_EPOCH, ()),
    "sum_by_key": (purchases.sum_by_key, R.SUM_BY_KEY, ()),
    "keyed_state_total": (purchases.keyed_state_total, R.KEYED_STATE_TOTAL, ()),
    "running_price_total": (purchases.running_price_total, R.RUNNING_PRICE_TOTAL, ()),
    "timestamp_policy": (purchases.timestamp_policy, R.TIMESTAMP_POLICY, ()),
    "hourly_price_updates": (purchases.hourly_price_updates, R.HOURLY_PRICE_UPDATES, ()),
    "hourly_price_final": (purchases.hourly_price_final, R.HOURLY_PRICE_FINAL, ()),
    "user_table": (purchases.user_table, R.USER_TABLE, ()),
    "processor_price_snapshots": (purchases.processor_price_snapshots, R.PROCESSOR_PRICE_SNAPSHOTS, ()),
    "merge_streams": (messages.merge_streams, R.MERGE_STREAMS, ()),
    "stream_source": (orders.stream_source, R.STREAM_SOURCE, ()),
    "sink_guard": (quality.sink_guard, R.SINK_GUARD, ()),
    "tap": (quality.tap, R.TAP, ()),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    job, sql, ignore = CASES[name]
    assert_same(job(spark, sf001), con, sql, ignore)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, odd_con, name):
    """The same comparison on a small copy of the tables full of nulls, repeats and repeated keys."""
    job, sql, ignore = CASES[name]
    assert_same(job(spark, odd), odd_con, sql, ignore)
