"""Checks for the drop-model backtest and for files with differing columns."""

from __future__ import annotations

import os

import pytest

import support
from claimlens.operators import risk as risk_ops
from claimlens.plans import risk
from claimlens.sources import files
from claimlens.sources.files import load_batch, read_claim_files, read_raw_table

HEADER = "claim_id,line_no,month_raw,service_category,claim_specialty,payer,paid_raw,received_at,source_file"
LINE = "1,1,202301,Facility,Surgery,Payer A,10.00,2023-02-01 00:00:00,a.csv"


def test_backtest_equals_a_model_that_never_saw_later_months(spark):
    features = risk.payer_features(spark, os.path.join(support.data_root(), "sf0.001"))
    tested = risk_ops.backtest(features).toPandas()
    months = sorted({row.month for row in features.select("month").distinct().collect()})
    assert len(tested) == features.select("payer").distinct().count() * (len(months) - 1)

    cutoff = months[-6]
    known = risk_ops.with_roles(features.where(features.month <= cutoff), train_on_unlabelled=False)
    assert known.where("trains").agg({"month": "max"}).first()[0] == months[-7]
    models = risk_ops.fit_and_score(risk_ops.model_rows(known))
    expected = {row.payer: row.prob for row in risk_ops.drop_probability(models).collect()}
    found = tested[(tested["cutoff"] == cutoff) & (tested["status"] == "ok")].set_index("payer")
    assert expected and set(found.index) == set(expected)
    for payer, prob in expected.items():
        assert found.loc[payer, "prob"] == pytest.approx(prob, abs=1e-9)
    assert tested[tested["month"] == months[-1]]["dropped"].isna().all()
    rated = tested[tested["hit"].notna()]
    for _, rows in rated.groupby("payer"):
        assert rows["hit_rate"].iloc[0] == pytest.approx(rows["hit"].astype(float).mean())


def test_column_of_a_later_file_is_kept(spark, tmp_path):
    raw, rejected = str(tmp_path / "raw"), str(tmp_path / "rejected")
    # Files made up for this test: one lacks columns, one is plain, one has a further column.
    (tmp_path / "short.csv").write_text("claim_id,line_no\n1,1\n")
    (tmp_path / "plain.csv").write_text(f"{HEADER}\n{LINE}\n")
    (tmp_path / "noted.csv").write_text(f"{HEADER},note\n{LINE},checked\n")
    load_batch(spark, [str(tmp_path / "short.csv")], 0, raw, rejected)
    assert read_raw_table(spark, raw).count() == 0
    load_batch(spark, [str(tmp_path / "plain.csv")], 1, raw, rejected)
    load_batch(spark, [str(tmp_path / "noted.csv")], 2, raw, rejected)
    assert {row.note for row in read_raw_table(spark, raw).collect()} == {None, "checked"}


def test_files_are_split_unless_values_hold_line_breaks(spark, tmp_path, monkeypatch):
    # Files made up for this test: many plain ones, one with line breaks in values, an empty one and a large one.
    for k in range(20):
        (tmp_path / f"day {k}%20.csv").write_text(f"{HEADER}\n{LINE}\n")
    broken = LINE.replace("Surgery", '"Surgery ""A""\nand\n5"')
    (tmp_path / "broken.csv").write_text(f"{HEADER}\n{broken}\n{LINE}\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "large.csv").write_text(f"{HEADER}\n" + f"{LINE}\n" * 20_000)
    parsed, whole = [], files.file_header
    monkeypatch.setattr(files, "file_header", lambda spark, path: parsed.append(path) or whole(spark, path))
    rows, rejected = read_claim_files(spark, sorted(map(str, tmp_path.iterdir())))
    assert len(parsed) == 2 and [os.path.basename(path) for path, _ in rejected] == ["empty.csv"]
    assert rows.count() == 20 + 2 + 20_000
    assert {row.claim_specialty for row in rows.select("claim_specialty").distinct().collect()} == {"Surgery", 'Surgery "A"\nand\n5'}
    monkeypatch.undo()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        large, _ = read_claim_files(spark, [str(tmp_path / "large.csv")])
        assert large.rdd.getNumPartitions() > 4 and large.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_months_without_a_known_outcome_can_be_left_out(spark):
    features = risk.payer_features(spark, os.path.join(support.data_root(), "sf0.001"))
    months = sorted({row.month for row in features.select("month").distinct().collect()})
    last = lambda **options: max(row.month for row in risk_ops.training_set(features, **options).select("month").collect())
    assert last() == months[-1]
    assert last(train_on_unlabelled=False) == months[-2]
    assert last(skip_last=True) == months[-3]
