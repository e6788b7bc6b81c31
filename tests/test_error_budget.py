"""Error budgets and dead letters of the order topic, on a few records with known answers."""

import datetime as dt

import pytest

from tidemark.operators.quality import BudgetExceeded
from tidemark.plans import quality
from tidemark.sources.topics import SCHEMAS

# Made up for the test: one valid order, and payloads that are broken on purpose.
ORDER = '{"orderId": 7, "locationId": "shop", "finalAmount": 2.5, "orderType": "GENERAL", "orderLineItems": []}'
PAYLOADS = {0: ["{", ORDER, "{", "{"], 1: [ORDER], 2: [None, "[]"]}


@pytest.fixture
def topic(spark, tmp_path):
    at = dt.datetime(2026, 5, 3)
    rows = [(part, offset, None, payload, at) for part, own in PAYLOADS.items() for offset, payload in enumerate(own)]
    spark.createDataFrame(rows + rows[:1], SCHEMAS["order_log"]).write.parquet(str(tmp_path / "order_log.parquet"))
    return tmp_path


def test_job_stops_after_its_report(spark, topic):
    report = str(topic / "report")
    with pytest.raises(BudgetExceeded, match="partition 0.* offset 3"):
        quality.run_error_budget(spark, str(topic), report, budget=2)
    assert sorted(map(tuple, spark.read.parquet(report).collect())) == [(0, 3, 3), (1, 0, None), (2, 1, None)]


def test_job_goes_on_within_its_budget(spark, topic):
    assert quality.run_error_budget(spark, str(topic), str(topic / "report"), budget=3).count() == 3


def test_dead_letters_are_written_by_partition(spark, topic):
    out = str(topic / "dead-letters")
    quality.write_dead_letters(quality.dead_letter(spark, str(topic)), out)
    written = spark.read.parquet(out).select("part_no", "log_offset", "payload").collect()
    assert sorted(map(tuple, written)) == [(0, 0, "{"), (0, 2, "{"), (0, 3, "{"), (2, 0, None), (2, 1, "[]")]


def test_oversized_records_are_dropped_and_counted(spark, topic):
    out = str(topic / "small")
    assert quality.run_sink_guard(spark, str(topic), out, max_bytes=10) == 2
    assert spark.read.parquet(out).count() == 4
