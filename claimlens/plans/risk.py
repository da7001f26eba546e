"""Drop-risk jobs: features, training data, per-payer models and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import risk, trends
from claimlens.operators.panel import observed_months
from claimlens.plans.common import load_clean
from claimlens.sources.tables import read_payer_watch


def features_of(clean: DataFrame) -> DataFrame:
    """Drop-risk features of every payer; the claims are read once, here."""
    sums = trends.payer_sums(clean)
    return risk.payer_features(trends.payer_panel(clean, sums), sums)


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.model_rows(risk.with_roles(payer_features(spark, data_dir)))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.fit_and_score(_model_rows(spark, data_dir))


def payer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight features and the drop label per payer and month."""
    return features_of(load_clean(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows each payer's model trains on."""
    return risk.training_set(payer_features(spark, data_dir))


def scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payer's latest feature row and its forecast month."""
    return risk.scoring_rows(payer_features(spark, data_dir))


def forecast_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest observed month and the month after it."""
    return risk.forecast_month(observed_months(load_clean(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancing weight per payer and label."""
    return risk.class_weights(_model_rows(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-payer z-scores of training and scoring rows."""
    return risk.scaled_features(_model_rows(spark, data_dir))


def fit_drop_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One logistic drop model per payer that can be fitted."""
    return risk.fit_drop_models(_scored(spark, data_dir))


def drop_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop probability for every fitted payer."""
    return risk.drop_probability(_scored(spark, data_dir))


def drop_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability or failure reason for each payer on the watch list."""
    return risk.risk_report(_scored(spark, data_dir), read_payer_watch(spark, data_dir))


def drop_risk_all_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability or failure reason for every payer in the feed."""
    return risk.risk_report(_scored(spark, data_dir))


def payer_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What lost most in every sharp monthly fall of every payer."""
    return risk.drop_causes(load_clean(spark, data_dir))


def drop_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each payer's drop model was right about past months."""
    return risk.backtest(payer_features(spark, data_dir))
