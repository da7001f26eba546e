"""Per-payer drop-risk model: features, labels, scaling, fit and scoring.

One plan serves every payer at once. The month x payer panel is small (months
x payers rows), so all windows run on it, partitioned by payer or by month.
Scaling, class weights, fit and score follow one shuffle by payer. The only
Python step is the fit: a grouped ``applyInPandas`` whose groups are one payer's
rows, at most one per observed month, so a group stays small however many
claims a payer has.

The model is a weighted, L2-regularised logistic regression with a free
intercept: minimise sum_i weight_i * logloss_i + 0.5 * |w|^2, with balanced
class weights n / (2 * class count). Features are standardised per payer from
its training rows (population deviation; a zero deviation counts as 1).
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from claimlens.functions import month_cycle, next_month, round_half_even, safe_ratio, sum0
from claimlens.operators import logistic
from claimlens.operators.common import materialize, months_broadcast
from claimlens.operators.panel import (
    drop_latest_month,
    monthly_sums,
    observed_months,
    with_share,
    zero_fill,
)
from claimlens.operators.series import drop_label, mom_change, series_window

FEATURES = ("net_t", "net_lag1", "mom_t", "ma3_t", "share_t", "hhi_t", "sin_m", "cos_m")
Z_FEATURES = tuple(f"z_{f}" for f in FEATURES)
MIN_TRAIN_ROWS = 8
DROP_THRESHOLD = 0.30
# Spacing of doubles near 1: a deviation below n times this share of the mean is rounding noise.
ROUNDING = 2.2e-16


def payer_features(
    panel: DataFrame, sums: DataFrame | None = None, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Eight features and the next-month drop label per payer and month.

    ``panel`` is the zero-filled (month, payer, net) panel. The months' totals
    and concentration come from ``sums``, the same rows before filling, if
    given. All outputs are doubles. The latest month is kept, with label 0.
    """
    w = series_window(("payer",))
    net = F.col("net")
    share = F.col("share")
    months = with_share(panel if sums is None else sums, "net").groupBy("month").agg(
        F.sum("net").alias("total"), F.coalesce(F.sum(share * share), F.lit(0.0)).alias("hhi_t")
    )
    sin_m, cos_m = month_cycle(F.col("month"))
    frame = w.rowsBetween(-2, 0)
    prev = F.lag(net).over(w)
    return panel.join(months_broadcast(months), "month").select(
        "payer",
        "month",
        net.cast("double").alias("net_t"),
        prev.cast("double").alias("net_lag1"),
        mom_change(net, prev).alias("mom_t"),
        (F.sum(net).over(frame).cast("double") / F.count(F.lit(1)).over(frame)).alias("ma3_t"),
        safe_ratio(net, F.col("total")).alias("share_t"),
        "hhi_t",
        sin_m.alias("sin_m"),
        cos_m.alias("cos_m"),
        drop_label(net, F.lead(net).over(w), threshold).alias("label"),
    )


def with_roles(
    features: DataFrame, by: tuple[str, ...] = ("payer",), train_on_unlabelled: bool = True,
    skip_last: bool = False,
) -> DataFrame:
    """Feature rows with ``trains``, ``scores`` and ``n_train``, for one model per ``by``.

    A row trains if all eight features are defined; the latest row is scored.
    It has no next month to label it and counts as no drop:
    ``train_on_unlabelled=False`` keeps it out of training. ``skip_last`` takes
    the latest month as incomplete: it goes, and so does the month before,
    whose label rests on it.
    """
    model = Window.partitionBy(*by)
    age = F.row_number().over(model.orderBy(F.col("month").desc()))
    dropped = 2 if skip_last else 0 if train_on_unlabelled else 1
    complete = reduce(Column.__and__, [F.col(f).isNotNull() for f in FEATURES])
    return (
        features.withColumn("_cl_age", age)
        .withColumn("scores", F.col("_cl_age") == 1)
        .withColumn("trains", complete & (F.col("_cl_age") > dropped))
        .withColumn("n_train", F.count_if("trains").over(model))
        .drop("_cl_age")
    )


def training_set(features: DataFrame, **options) -> DataFrame:
    """The rows that train each payer's model, and their number; options as in :func:`with_roles`."""
    return with_roles(features, **options).where("trains").select(*features.columns, "n_train")


def scoring_rows(features: DataFrame) -> DataFrame:
    """Each payer's row for the latest month, and the month it forecasts.

    The panel is zero-filled, so every payer has a row in the latest month.
    """
    return with_roles(features).where("scores").select(
        "payer", "month", *FEATURES, next_month(F.col("month")).alias("forecast_month")
    )


def forecast_month(months: DataFrame) -> DataFrame:
    """The latest month and the first day of the month after it."""
    latest = months.agg(F.max("month").alias("latest_month"))
    return latest.select("latest_month", next_month(F.col("latest_month")).alias("forecast_month"))


def model_rows(rows: DataFrame, by: tuple[str, ...] = ("payer",)) -> DataFrame:
    """Rows of :func:`with_roles` with what a fit needs: ``classes``, ``weight`` and z-scores.

    The weight balances the classes: n_train / (2 * training rows of the label).
    Z-scores come from the model's training rows. A feature null in the scored
    row is left out of the model: its z column is null on all of its rows. All
    of it is one window over the rows of a model, at most one a month.
    """
    model = Window.partitionBy(*by)
    trains = F.col("trains")
    drops = F.count_if(trains & (F.col("label") == 1)).over(model)
    same_label = F.when(F.col("label") == 1, drops).otherwise(F.col("n_train") - drops)
    zs = []
    for f in FEATURES:
        known = F.when(trains, F.col(f))
        mean, sd = F.avg(known).over(model), F.stddev_pop(known).over(model)
        constant = (F.min(known).over(model) == F.max(known).over(model)) | (
            sd <= F.col("n_train") * F.lit(ROUNDING) * F.abs(mean)
        )
        usable = F.max(F.col("scores") & F.col(f).isNotNull()).over(model)
        zs.append(F.when(usable, (F.col(f) - mean) / F.when(constant, 1.0).otherwise(sd)).alias(f"z_{f}"))
    return rows.select(
        "*",
        ((drops > 0).cast("int") + (drops < F.col("n_train")).cast("int")).alias("classes"),
        F.when(trains, F.col("n_train") / (F.lit(2.0) * same_label)).alias("weight"),
        *zs,
    )


def class_weights(rows: DataFrame) -> DataFrame:
    """Balancing weight per payer and label, from :func:`model_rows`."""
    return rows.where("trains").groupBy("payer", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.first("weight").alias("weight")
    )


def scaled_features(rows: DataFrame) -> DataFrame:
    """Z-scores of :func:`model_rows`, one row for each ``role`` of a row: ``train`` or ``score``."""
    roles = F.array_compact(F.array(F.when(F.col("trains"), F.lit("train")), F.when(F.col("scores"), F.lit("score"))))
    return rows.where("n_train > 0").select("payer", "month", F.explode(roles).alias("role"), *Z_FEATURES)


FIT_FIELDS = [
    StructField("intercept", DoubleType()),
    StructField("coefficients", ArrayType(DoubleType())),
    StructField("prob", DoubleType()),
]


# Ship the per-group fit to Python workers with the task, so executors need
# numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(logistic)


def fit_and_score(
    rows: DataFrame, by: tuple[str, ...] = ("payer",), keep: tuple[str, ...] = (),
    min_rows: int = MIN_TRAIN_ROWS,
) -> DataFrame:
    """One row per model: its status, coefficients and the probability of a drop.

    ``rows`` come from :func:`model_rows`; they are dealt by model already, so
    this adds no shuffle. ``month`` and ``keep`` are those of the scored row.
    ``status`` is ``too_few_rows`` below ``min_rows`` training rows,
    ``single_class`` if their labels are all equal, else ``ok``; only then is
    there a model. Coefficients follow the feature order; a left-out feature
    gets 0.
    """
    status = (
        F.when(F.col("n_train") < min_rows, F.lit("too_few_rows"))
        .when(F.col("classes") < 2, F.lit("single_class"))
        .otherwise(F.lit("ok"))
    )
    kept = [*by, "month", "n_train", "status", *[c for c in keep if c not in by]]
    inputs = rows.withColumn("status", status).select(*kept, "trains", "scores", "label", "weight", *Z_FEATURES)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        return logistic.fit_group(group, kept, Z_FEATURES)

    schema = StructType([*inputs.select(*kept).schema.fields, *FIT_FIELDS])
    return inputs.groupBy(*by).applyInPandas(fit, schema)


def fit_drop_models(scored: DataFrame) -> DataFrame:
    """The fitted models: intercept, eight coefficients and n_train per payer."""
    return scored.where("status = 'ok'").select("payer", "intercept", "coefficients", "n_train")


def drop_probability(scored: DataFrame) -> DataFrame:
    """Probability of a drop in the month after the scored row, per fitted payer."""
    return scored.where("status = 'ok'").select("payer", next_month(F.col("month")).alias("forecast_month"), "prob")


def risk_report(scored: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Status and probability for each requested payer, or for all of them.

    ``scored`` is :func:`fit_and_score`, with a row for each payer of the
    panel. Every requested payer gets a row; one that the panel lacks is an
    ``unknown_payer``.
    """
    if requested is not None:
        scored = requested.select("payer").join(scored, "payer", "left")
    return scored.select(
        "payer",
        next_month(F.col("month")).alias("month"),
        "prob",
        round_half_even(F.col("prob") * F.lit(100.0), 1).alias("prob_pct"),
        "n_train",
        F.coalesce("status", F.lit("unknown_payer")).alias("status"),
    )


def drop_causes(clean: DataFrame, top: int = 15, threshold: float = DROP_THRESHOLD) -> DataFrame:
    """For every sharp monthly fall of a payer, the pairs of service category and
    specialty that lost most.

    A fall is labelled as in :func:`payer_features`. The latest month is
    incomplete and left out. Only the falls' two months are joined to the sums.
    """
    pair = ["service_category", "claim_specialty"]
    sums = materialize(monthly_sums(clean, ("payer", *pair)))
    by_payer = sums.groupBy("payer", "month").agg(F.sum("value").cast("decimal(28,2)").alias("net"))
    panel = zero_fill(by_payer, ("payer",), observed_months(sums), ("net",))
    w = series_window(("payer",))
    series = panel.select(
        "payer", "month", "net", F.lag("month").over(w).alias("month_prev"), F.lag("net").over(w).alias("before")
    )
    falls = drop_latest_month(series).where(
        (F.col("net") < F.col("before")) & (drop_label(F.col("before"), F.col("net"), threshold) == 1)
    )
    sides = falls.select(
        "payer",
        F.col("month").alias("fall"),
        "month_prev",
        (F.col("net") - F.col("before")).alias("payer_delta"),
        F.explode(F.array("month_prev", "month")).alias("month"),
    )
    is_prev = F.col("month") == F.col("month_prev")
    changes = (
        sums.join(sides, ["payer", "month"])
        .groupBy("payer", F.col("fall"), "month_prev", "payer_delta", *pair)
        .agg(
            sum0(F.when(is_prev, F.col("value"))).cast("decimal(28,2)").alias("net_prev"),
            sum0(F.when(~is_prev, F.col("value"))).cast("decimal(28,2)").alias("net_cur"),
        )
        .withColumn("delta", F.col("net_cur") - F.col("net_prev"))
    )
    order = Window.partitionBy("payer", "fall").orderBy("delta", *pair)
    ranked = changes.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select(
        "payer", F.col("fall").alias("month"), "month_prev", *pair, "net_prev", "net_cur", "delta", "rank",
        "payer_delta", safe_ratio(F.col("delta"), F.col("payer_delta")).alias("contribution"),
    )


def backtest(features: DataFrame) -> DataFrame:
    """The drop model of every payer, fitted before each month and scored on it.

    Each payer and cutoff is a model of its own, with the months before the
    cutoff to train on. ``dropped`` is null for the latest month, which is
    incomplete. ``hit_rate`` is the payer's share of right predictions.
    """
    payer = Window.partitionBy("payer")
    ahead = payer.orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    later = F.collect_list("month").over(ahead)
    rows = features.withColumn("later", later).select(
        *features.columns,
        F.get("later", F.lit(1)).alias("next"),
        F.when(F.size("later") > 2, F.col("label") == 1).alias("dropped"),
        F.explode(F.slice("later", F.lit(1), F.size("later") - 1)).alias("cutoff"),
    )
    by = ("payer", "cutoff")
    roles = with_roles(rows, by, train_on_unlabelled=False)
    scored = fit_and_score(model_rows(roles, by), by, ("next", "dropped"))
    hit = (F.col("prob") > 0.5) == F.col("dropped")
    return scored.select(
        "payer", "cutoff", F.col("next").alias("month"), "n_train", "status", "prob", "dropped", hit.alias("hit"),
        F.avg(hit.cast("double")).over(payer).alias("hit_rate"),
    )
