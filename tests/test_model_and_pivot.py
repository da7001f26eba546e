"""Checks for the jobs whose result cannot be stated in SQL.

The wide month x category table must round-trip to the long panel. Each
fitted drop model must satisfy the optimality condition of its objective,
checked by an independent numpy gradient. The probabilities must follow from
the models, and the report must give every requested payer exactly one row.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

import support
from claimlens.operators import logistic
from claimlens.operators import risk as risk_ops
from claimlens.plans import risk, trends
from claimlens.plans.common import load_clean
from claimlens.sources.tables import read_payer_watch

FOLDERS = ("sf0.001", "odd")


def _folder(name: str) -> str:
    path = os.path.join(support.data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} data folder")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
def test_wide_panel_round_trips_to_long_panel(spark, folder, tmp_path):
    data_dir = _folder(folder)
    trends.monthly_category_wide(spark, data_dir).write.parquet(str(tmp_path / "wide"))
    wide = spark.read.parquet(str(tmp_path / "wide")).toPandas()
    long = trends.monthly_by_category(spark, data_dir).toPandas()
    categories = sorted(set(long["service_category"]))
    names = [c for c in wide.columns if c != "month"]
    assert len({c.lower() for c in names}) == len(names) == len(categories)
    column = dict(zip(categories, names, strict=True))
    assert all(column[c] == c or column[c] == f"{c} (2)" for c in categories)
    assert len(wide) == long["month"].nunique() == wide["month"].nunique()
    melted = {
        (row["month"], c): float(row[column[c]]) for _, row in wide.iterrows() for c in categories
    }
    expected = {
        (r.month, r.service_category): float(r.net) for r in long.itertuples()
    }
    assert melted.keys() == expected.keys()
    for key, value in expected.items():
        assert melted[key] == pytest.approx(value, abs=1e-6), key


def _objective_gradient(x, y, w, intercept, coef):
    """Gradient of sum(w * logloss) + 0.5 * |coef|^2 (intercept not penalised)."""
    z = intercept + x @ coef
    p = 1.0 / (1.0 + np.exp(-z))
    r = w * (p - y)
    return np.concatenate([[r.sum()], x.T @ r + coef])


def test_solver_reaches_the_optimum_on_random_problems():
    rng = np.random.default_rng(7)
    for _ in range(20):
        n, k = rng.integers(8, 40), rng.integers(1, 9)
        x = rng.normal(size=(n, k))
        y = (rng.random(n) < 0.4).astype(float)
        y[0], y[1] = 0.0, 1.0
        w = rng.uniform(0.2, 3.0, size=n)
        intercept, coef = logistic.solve_logistic(x, y, w)
        grad = _objective_gradient(x, y, w, intercept, coef)
        assert np.max(np.abs(grad)) < 1e-7


def test_solver_handles_separable_and_constant_columns():
    # Perfectly separable labels: the L2 penalty keeps the optimum finite.
    x = np.array([[-2.0, 0.0], [-1.0, 0.0], [1.0, 0.0], [2.0, 0.0]])
    y = np.array([0.0, 0.0, 1.0, 1.0])
    w = np.ones(4)
    intercept, coef = logistic.solve_logistic(x, y, w)
    assert all(math.isfinite(v) for v in [intercept, *coef])
    assert coef[1] == pytest.approx(0.0, abs=1e-12)
    assert np.max(np.abs(_objective_gradient(x, y, w, intercept, coef))) < 1e-7


@pytest.mark.parametrize("folder", FOLDERS)
def test_fitted_models_are_optimal_and_probabilities_follow(spark, folder):
    data_dir = _folder(folder)
    rows = risk_ops.model_rows(risk_ops.with_roles(risk.features_of(load_clean(spark, data_dir))))
    inputs = rows.where(f"trains AND classes = 2 AND n_train >= {risk_ops.MIN_TRAIN_ROWS}").toPandas()
    fitted = risk_ops.fit_and_score(rows)
    models = risk_ops.fit_drop_models(fitted).toPandas().set_index("payer")
    assert sorted(models.index) == sorted(set(inputs["payer"]))
    for payer, rows_of in inputs.groupby("payer"):
        x = rows_of[list(risk_ops.Z_FEATURES)].astype(float).fillna(0.0).to_numpy()
        y = rows_of["label"].to_numpy(dtype=float)
        w = rows_of["weight"].to_numpy(dtype=float)
        model = models.loc[payer]
        coef = np.asarray(model["coefficients"], dtype=float)
        grad = _objective_gradient(x, y, w, model["intercept"], coef)
        assert np.max(np.abs(grad)) < 1e-6, payer
        assert int(model["n_train"]) == len(rows_of)

    scaled = risk_ops.scaled_features(rows).filter("role = 'score'").toPandas().set_index("payer")
    probs = risk_ops.drop_probability(fitted).toPandas().set_index("payer")
    assert sorted(probs.index) == sorted(models.index)
    for payer, row in probs.iterrows():
        model = models.loc[payer]
        z = scaled.loc[payer, list(risk_ops.Z_FEATURES)].astype(float).fillna(0.0).to_numpy()
        linear = model["intercept"] + float(np.dot(np.asarray(model["coefficients"]), z))
        assert row["prob"] == pytest.approx(1.0 / (1.0 + math.exp(-linear)), rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_gives_each_requested_payer_one_row(spark, folder):
    data_dir = _folder(folder)
    report = risk.drop_risk_report(spark, data_dir).toPandas()
    watch = read_payer_watch(spark, data_dir).select("payer").toPandas()
    assert sorted(report["payer"].dropna()) == sorted(watch["payer"].dropna())
    train = risk.training_set(spark, data_dir).toPandas()
    stats = train.groupby("payer")["label"].agg(["size", "nunique"])
    for row in report.itertuples():
        if row.status == "ok":
            assert 0.0 < row.prob < 1.0
            assert row.prob_pct == pytest.approx(round(row.prob * 100.0, 1), abs=0.05)
            assert stats.loc[row.payer, "size"] >= risk_ops.MIN_TRAIN_ROWS
            assert stats.loc[row.payer, "nunique"] == 2
        else:
            assert row.prob is None or math.isnan(row.prob)
        if row.status == "unknown_payer":
            assert row.payer not in stats.index or row.payer is None


def test_tiny_shares_still_count_as_a_feature(spark):
    """A payer whose share of the total is near 1e-10 keeps a share feature of deviation 1."""
    months = [dt.date(2023, m, 1) for m in range(1, 13)]
    values = {f: 1.0 for f in risk_ops.FEATURES}
    rows = [("Small", m, *[(values | {"share_t": 1e-10 * (1 + k % 3)})[f] for f in risk_ops.FEATURES]) for k, m in enumerate(months)]
    columns = ", ".join(f"{f} double" for f in risk_ops.FEATURES)
    features = spark.createDataFrame([(*row, 0.0) for row in rows], f"payer string, month date, {columns}, label double")
    scaled = risk_ops.scaled_features(risk_ops.model_rows(risk_ops.with_roles(features))).where("role = 'train'").toPandas()
    assert scaled["z_share_t"].std(ddof=0) == pytest.approx(1.0)
    assert (scaled["z_net_t"] == 0).all()
