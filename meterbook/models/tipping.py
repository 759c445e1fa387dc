"""Logistic regression model for whether a trip records a tip."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import materialize, scratch_folder
from meterbook.models.features import TRAINING_END, picked_up_before
from meterbook.sources.dataset import Dataset

_CATEGORICAL_FEATURES = ["payment_type", "vendor_id", "pickup_location_id", "hour"]
# L2 regularization strength, in trips. Keeps rare zones close to the overall tipping rate.
_PRIOR_TRIPS = 2.0


def tip_probabilities(
    trips: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on trips before ``training_end`` and predict the tip probability of later trips.

    The logistic regression is trained on counts per feature combination, not on individual trips.
    Feature hashing handles null and unseen categories and keeps the model size fixed.
    """
    labelled_df = trips.filter("tip_amount IS NOT NULL").withColumns(
        {"tipped": F.col("tip_amount") > 0, "hour": F.hour("pickup_datetime")}
    )
    is_train = picked_up_before(training_end)
    aggregates = F.count("*").alias("trips"), F.count_if("tipped").alias("tips")
    counts_df = (
        labelled_df.filter(is_train).groupBy(*_CATEGORICAL_FEATURES).agg(*aggregates)
    )
    # Weight each combination by the square root of its trip count to limit the effect of duplicates.
    stack_expr = "stack(2, 1D, tips / sqrt(trips), 0D, (trips - tips) / sqrt(trips))"
    train_df = counts_df.selectExpr(
        *_CATEGORICAL_FEATURES, f"{stack_expr} AS (label, weight)"
    )
    train_df = materialize(train_df.filter("weight > 0"))
    total_weight, base_rate = train_df.selectExpr(
        "sum(weight)", "sum(weight * label) / sum(weight)"
    ).collect()[0]
    test_df = labelled_df.filter(~is_train)
    if base_rate in (None, 0, 1):
        scored_df = test_df.withColumn(
            "probability", F.lit(0.5 if base_rate is None else base_rate)
        )
    else:
        hasher = FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES,
            categoricalCols=_CATEGORICAL_FEATURES,
            outputCol="features",
            numFeatures=1 << 15,
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_TRIPS / total_weight,
            standardization=False,
            maxIter=30,
            tol=1e-5,
        )
        model = _strip_training_summary(
            trips.sparkSession, regression.fit(hasher.transform(train_df))
        )
        scored_df = model.transform(hasher.transform(test_df))
        scored_df = scored_df.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    output_cols = ["vendor_id", "pickup_datetime", "pickup_location_id", "payment_type"]
    return scored_df.select(*output_cols, "tipped", "probability")


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, so it can be serialized to tasks.

    The training summary of a newly fitted model references the session, and a session cannot be
    serialized once it has observed a metric, which happens on every data load.
    """
    path = f"{scratch_folder(spark, 'model')}/tipping"
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)


def predict_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tip probabilities for trips from 2025 onward, training on earlier trips."""
    return tip_probabilities(Dataset(spark, data_dir).trips())
