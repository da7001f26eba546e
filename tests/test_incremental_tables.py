"""The summary's folders stay few and complete, and a month's rewrite reads that month only."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from claimlens.sources.tables import RAW_CLAIM_SCHEMA
from claimlens.streaming import month_rewrite, upsert

TOTALS = "month date, payer string, pos decimal(28,2), neg decimal(28,2), net decimal(28,2), rows long, last_received_at timestamp"


@pytest.mark.parametrize("crash", [None, 5])
def test_summary_keeps_all_totals_in_few_folders(spark, tmp_path, monkeypatch, crash):
    monkeypatch.setattr(upsert, "SLOTS", 3)
    folder, expected = str(tmp_path / "summary"), {}
    for batch in range(11):
        keys = [("first", batch)] if batch == 0 else [(f"p{batch % 4}", batch)]
        rows = [(dt.date(2023, 1, 1), payer, n, 0, n, n, dt.datetime(2023, 2, 1)) for payer, n in keys]
        updates = spark.createDataFrame([(m, p, *map(Decimal, (a, b, c)), n, t) for m, p, a, b, c, n, t in rows], TOTALS)
        if batch == crash:
            # The gathering of all totals fails once; the batch is then run again.
            with monkeypatch.context() as broken:
                broken.setattr(upsert, "_latest", lambda totals: totals.select("no_such_column"))
                with pytest.raises(Exception, match="no_such_column"):
                    upsert.write_totals(spark, folder, updates, batch)
        upsert.write_totals(spark, folder, updates, batch)
        expected |= dict(keys)
        found = {row.payer: row.rows for row in upsert.read_summary(spark, folder, updates.schema).collect()}
        assert found == expected
    assert len([name for name in os.listdir(folder) if name.startswith("part=")]) == 5


def test_rewriting_a_month_reads_that_month_only(spark, tmp_path):
    rules = spark.createDataFrame([("None", None, False)], "raw_category string, recode_to string, excluded boolean")
    aliases = spark.createDataFrame([("X", "Y")], "alias string, specialty string")
    at = dt.datetime(2023, 5, 1)
    raw, clean = str(tmp_path / "raw"), str(tmp_path / "clean")
    # Claim lines made up for this test; one has no valid month.
    batches = [[(1, 1, "202301", "A", "B", "P", "1.00", at, "f"), (2, 1, "202302", "A", "B", "P", "2.00", at, "f"), (3, 1, "2023-02", "A", "B", "P", "2.00", at, "f")], [(4, 1, "202302", "A", "B", "P", "4.00", at, "g")]]
    for number, rows in enumerate(batches):
        month_rewrite.rewrite_touched_months(spark, spark.createDataFrame(rows, RAW_CLAIM_SCHEMA), number, raw, clean, rules, aliases)
    assert sorted(row.claim_id for row in spark.read.parquet(clean).collect()) == [1, 2, 4]
    february = month_rewrite.history_of_months(spark, raw, [dt.date(2023, 2, 1)])
    assert len(february.inputFiles()) >= 2 and february.count() == 2
    plan = february._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "service_month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_lines_of_a_month_are_dealt_to_even_tasks_before_they_are_cleaned(spark, tmp_path):
    folder = str(tmp_path / "raw")
    # A claim line made up for this test.
    line = (1, 1, "202301", "A", "B", "P", "1.00", dt.datetime(2023, 5, 1), "f", dt.date(2023, 1, 1), 0)
    spark.createDataFrame([line], month_rewrite.HISTORY_SCHEMA).write.partitionBy("service_month", "ingest_batch").parquet(folder)
    plan = month_rewrite.history_of_months(spark, folder, [dt.date(2023, 1, 1)])._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
