"""Predict which new bookings are likely to be amended and therefore appear in the audit log."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve.functions.clock import moment
from tradesieve.session import checkpoint_dataframe

NUM_HASH_FEATURES = 4096

# Precision of the Gaussian prior on each coefficient, which shrinks rare categories towards the average.
PRIOR_STRENGTH = 4.0


def _feature_columns() -> dict[str, Column]:
    """Return the features available at load time. Size is log10 of the notional in millions, rounded to 0.25."""
    instrument, source = (
        F.coalesce(name, F.lit("(none)"))
        for name in ("instrument_type", "source_system")
    )
    size = (
        F.round(F.log10(F.when(F.col("notional") > 0, F.col("notional") / 1e6)) * 4) / 4
    )
    return {
        "instrument": instrument,
        "source": source,
        "desk": F.concat_ws("/", instrument, source),
        "size": F.coalesce(size, F.lit(0.0)),
    }


def build_labelled_bookings(messages: DataFrame) -> DataFrame:
    """For each trade with a version 1, return the earliest such message's features and the ``amended`` label."""
    booking = F.struct(
        "loaded_at", *(value.alias(name) for name, value in _feature_columns().items())
    )
    return (
        messages.filter(F.col("trade_id").isNotNull() & (F.col("version") >= 1))
        .groupBy("trade_id")
        .agg(
            F.min(F.when(F.col("version") == 1, booking)).alias("booking"),
            (F.max("version") > 1).alias("amended"),
        )
        .filter(F.col("booking").isNotNull())
        .select("trade_id", "amended", "booking.*")
    )


def train_model(bookings: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, or return None if there are no bookings to train on.

    Identical examples are first aggregated into one weighted row, so the cost of a solver iteration
    does not depend on the number of trades.
    """
    feature_names = list(_feature_columns())
    weighted_examples = checkpoint_dataframe(
        bookings.groupBy(
            *feature_names, F.col("amended").cast("double").alias("label")
        ).count()
    )
    num_examples = weighted_examples.agg(F.sum("count")).first()[0]
    if not num_examples:
        return None
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=feature_names, outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / num_examples,
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def predict_amendment_risk(messages: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the ``risk`` of bookings loaded at or after ``train_before``, training only on earlier ones."""
    bookings = checkpoint_dataframe(build_labelled_bookings(messages))
    is_training = F.col("loaded_at") < moment(train_before)
    model = train_model(bookings.filter(is_training))
    if model is None:
        return bookings.select("trade_id", "amended", F.lit(0.5).alias("risk"))
    risk = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(bookings.filter(~is_training)).select(
        "trade_id", "amended", risk.alias("risk")
    )
