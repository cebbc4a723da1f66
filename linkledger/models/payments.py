"""Predict whether a started payment is completed, and how much a payer gives.

Both models train on sign-ups before a cutoff and score those on or after it. Features exclude the payment itself
and cover contact fields, time on page, game completion and traffic source.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.functions.times import start_of_day
from linkledger.operators.changes import PARTICIPANT_KEY
from linkledger.session import checkpoint

_NUMERIC_FEATURES = (
    "has_telephone",
    "has_name",
    "has_email",
    "played",
    "timed",
    "log_seconds",
    "log_views",
)
_CATEGORICAL_FEATURES = ("tenant", "campaign", "channel")

# Feature hashing keeps the model size fixed regardless of the number of campaigns.
_NUM_HASH_FEATURES = 2**16

# Longer durations indicate a page left idle and say nothing about engagement.
_MAX_ENGAGEMENT_SECONDS = 2 * 3600
_TYPICAL_SECONDS = 60

# L2 regularisation strength. It is divided by the row count, so it weakens as the training set grows.
_PRIOR_STRENGTH = 5.0


@dataclass(frozen=True)
class TrainTestSplit:
    """Participants with their features and ``label``, split by sign-up time."""

    training: DataFrame
    scoring: DataFrame


def _build_examples(
    views: DataFrame, participants: DataFrame, label: Column, cutoff: date
) -> TrainTestSplit:
    view_order_nulls_last = F.struct(
        F.col("created").isNull(), "created", "campaign_id", "view_r"
    )
    view_stats = views.groupBy("tenant", F.col("participant_id").alias("id")).agg(
        F.count("*").alias("views"), F.min(view_order_nulls_last).alias("entry")
    )
    has_valid_duration = F.col("time_spent").between(1, _MAX_ENGAGEMENT_SECONDS)
    numeric_features = {
        "has_telephone": F.col("telephone") != "",
        "has_name": F.col("name") != "",
        "has_email": F.col("email") != "",
        "played": participant.is_finished(),
        "timed": has_valid_duration,
        "log_seconds": F.when(
            has_valid_duration, F.log(F.col("time_spent") / _TYPICAL_SECONDS)
        ),
        "log_views": F.log1p("views"),
    }
    examples = checkpoint(
        participants.dropna(subset="created")
        .join(view_stats, list(PARTICIPANT_KEY), "left")
        .select(
            *PARTICIPANT_KEY,
            "amount",
            label.cast("double").alias("label"),
            (F.col("created") < start_of_day(cutoff)).alias("is_training"),
            *(
                F.zeroifnull(numeric_features[name].cast("double")).alias(name)
                for name in _NUMERIC_FEATURES
            ),
            F.concat_ws("/", "tenant", F.col("entry.campaign_id").cast("string")).alias(
                "campaign"
            ),
            F.lower(F.regexp_extract("entry.view_r", r"\p{L}+", 0)).alias("channel"),
        )
    )
    return TrainTestSplit(
        examples.where("is_training"), examples.where("NOT is_training")
    )


def _fit(
    estimator: Estimator, training: DataFrame, fallback_stages: list[Transformer]
) -> PipelineModel:
    """Fit a linear ``estimator``, or return a constant model made of ``fallback_stages`` if ``training`` is empty."""
    row_count = training.count()
    if row_count == 0:
        return PipelineModel(fallback_stages)
    hasher = FeatureHasher(
        inputCols=[*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    estimator.setParams(
        regParam=_PRIOR_STRENGTH / row_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, estimator]).fit(training)


def build_propensity_examples(
    views: DataFrame, participants: DataFrame, cutoff: date
) -> TrainTestSplit:
    """Build examples from participants who started a payment, labelled 1 if it was paid."""
    return _build_examples(
        views, participants.dropna(subset="status"), participant.is_paid(), cutoff
    )


def train_propensity(training: DataFrame) -> PipelineModel:
    """Train a logistic regression for payment completion. If ``training`` is empty, the model always predicts 0.5."""
    fallback_stages = [
        SQLTransformer(
            statement="SELECT *, 0.5D AS prior_unpaid, 0.5D AS prior_paid FROM __THIS__"
        ),
        VectorAssembler(
            inputCols=["prior_unpaid", "prior_paid"], outputCol="probability"
        ),
    ]
    return _fit(LogisticRegression(family="binomial"), training, fallback_stages)


def score_propensity(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each participant's true label (``paid``) and predicted ``probability``."""
    probability = 1 - vector_to_array(F.col("probability"))[0]
    return model.transform(examples).select(
        *PARTICIPANT_KEY,
        (F.col("label") == 1).alias("paid"),
        probability.alias("probability"),
    )


def propensity_quality(scores: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, the log loss, and the baseline log loss of predicting the training paid rate."""

    def log_loss(probability: Column) -> Column:
        return -F.avg(
            F.log(F.when(F.col("paid"), probability).otherwise(1 - probability))
        )

    labelled_scores = scores.withColumn("label", F.col("paid").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_scores
    )
    paid_rate = training.select(F.avg("label")).first()[0]
    return scores.agg(
        F.count("*").alias("scored_rows"),
        F.lit(auc).alias("area_under_roc"),
        log_loss(F.col("probability")).alias("log_loss"),
        log_loss(F.lit(paid_rate).cast("double")).alias("baseline_log_loss"),
    )


def build_amount_examples(
    views: DataFrame, participants: DataFrame, cutoff: date
) -> TrainTestSplit:
    """Build examples from participants who paid a positive amount, labelled with the log amount."""
    payers = participants.where(participant.is_paid() & (F.col("amount") > 0))
    return _build_examples(views, payers, F.log("amount"), cutoff)


def train_amount(training: DataFrame) -> PipelineModel:
    """Train a ridge regression on the log amount. The log scale limits the influence of very large payments.

    If ``training`` is empty, the model always predicts an amount of 1.
    """
    fallback_stages = [
        SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")
    ]
    return _fit(LinearRegression(solver="l-bfgs"), training, fallback_stages)


def score_amount(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each payer's actual ``amount`` and ``predicted_amount``."""
    return model.transform(examples).select(
        *PARTICIPANT_KEY, "amount", F.exp("prediction").alias("predicted_amount")
    )


def amount_quality(scores: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error, and the baseline error of predicting the training median."""

    def log_error(log_prediction: Column) -> Column:
        return F.avg(F.abs(log_prediction - F.log("amount")))

    log_median = training.select(F.percentile_approx("label", 0.5)).first()[0]
    return scores.agg(
        F.count("*").alias("scored_rows"),
        log_error(F.log("predicted_amount")).alias("log_error"),
        log_error(F.lit(log_median).cast("double")).alias("baseline_log_error"),
    )
