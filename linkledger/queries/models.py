"""Predictions, segments and scores from the machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkledger.models.forecast import forecast_views
from linkledger.models.recommendations import recommend_campaigns
from linkledger.models.suspicion import behaviour_signals, suspicion_scores
from linkledger.plans import training
from linkledger.queries.defaults import FORECAST_START, TRAINING_CUTOFF
from linkledger.sources.dataset import Dataset
from linkledger.sources.warehouse import Warehouse


def payment_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the success probability of each payment started on or after ``cutoff``, training on earlier ones."""
    dataset = Dataset(spark, data_dir)
    return training.run_payment_propensity(
        Warehouse.scratch(spark), dataset.views, dataset.participants, cutoff
    )


def payment_amount_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the payment amount for each payer from ``cutoff`` onward, for use in suggesting amounts."""
    dataset = Dataset(spark, data_dir)
    return training.run_payment_amounts(
        Warehouse.scratch(spark), dataset.views, dataset.participants, cutoff
    )


def link_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-traffic links into five segments by visitor behaviour."""
    dataset = Dataset(spark, data_dir)
    return training.run_link_segments(
        Warehouse.scratch(spark), dataset.views, dataset.participants
    )


def campaign_views_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return each campaign's forecast and actual daily views for the week beginning at ``start``."""
    return forecast_views(Dataset(spark, data_dir).views, start)


def campaign_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend three more of the tenant's campaigns to each supporter, based on other supporters' views."""
    dataset = Dataset(spark, data_dir)
    return recommend_campaigns(dataset.views, dataset.participants, cutoff)


def suspicious_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's behavioural features and anomaly score, for detecting bots and abuse."""
    dataset = Dataset(spark, data_dir)
    return suspicion_scores(behaviour_signals(dataset.views, dataset.participants))
