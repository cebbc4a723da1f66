"""Jobs that train a model, save it to the warehouse, score with the saved model and log evaluation metrics."""

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.times import timestamp_literal, utc_now
from linkledger.models import payments
from linkledger.models.segments import (
    link_behaviour_features,
    segment_centres,
    segment_links,
)
from linkledger.sources.warehouse import Warehouse


def _train_and_score(
    warehouse: Warehouse,
    name: str,
    examples: payments.TrainTestSplit,
    train: Callable[[DataFrame], PipelineModel],
    score: Callable[[PipelineModel, DataFrame], DataFrame],
    evaluate: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Train a model, publish its scores to the table ``name``, and log its path and metrics to ``<name>_quality``.

    The logged ``training_rows`` is 0 if the model is only a constant prior.
    """
    model_path = warehouse.path(f"models/{name}/{uuid.uuid4().hex}")
    train(examples.training).save(model_path)
    scores = warehouse.publish(
        name, score(PipelineModel.load(model_path), examples.scoring)
    )
    training_rows = F.lit(examples.training.count()).cast("long")
    metadata = {
        "training_rows": training_rows,
        "model_path": F.lit(model_path),
        "trained_at": timestamp_literal(utc_now()),
    }
    warehouse.record(
        f"{name}_quality", evaluate(scores, examples.training).withColumns(metadata)
    )
    return scores


def run_payment_propensity(
    warehouse: Warehouse, views: DataFrame, participants: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the probability that each payment started on or after ``cutoff`` is completed."""
    return _train_and_score(
        warehouse,
        "payment_propensity",
        payments.build_propensity_examples(views, participants, cutoff),
        payments.train_propensity,
        payments.score_propensity,
        payments.propensity_quality,
    )


def run_payment_amounts(
    warehouse: Warehouse, views: DataFrame, participants: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the payment amount for each payer who signed up on or after ``cutoff``."""
    return _train_and_score(
        warehouse,
        "payment_amounts",
        payments.build_amount_examples(views, participants, cutoff),
        payments.train_amount,
        payments.score_amount,
        payments.amount_quality,
    )


def run_link_segments(
    warehouse: Warehouse, views: DataFrame, participants: DataFrame
) -> DataFrame:
    """Publish each high-traffic link's segment to ``link_segments``, and the centroids to ``segment_centres``."""
    segmented = warehouse.publish(
        "link_segments", segment_links(link_behaviour_features(views, participants))
    )
    warehouse.publish("segment_centres", segment_centres(segmented))
    return segmented
