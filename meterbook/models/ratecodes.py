"""Imputation of missing rate codes from a trip's fare components."""

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import materialize
from meterbook.models.fares import Tariffs
from meterbook.models.features import TRAINING_END, picked_up_before, with_features
from meterbook.schemas import ROUTE_COLUMNS
from meterbook.sources.dataset import Dataset

# Feature name -> (SQL expression, rounding step, upper bound).
# The fare identifies flat rates; its ratio to the common tariff identifies higher metered rates.
_FEATURES = {
    "fare_clue": ("fare_amount", 1, 200),
    "markup_clue": ("try_divide(fare_amount, common_fare)", 0.05, 4),
    "tolls_clue": ("tolls_amount", 1, 30),
    "tax_clue": ("signum(mta_tax)", 1, 1),
    "airport_clue": ("signum(airport_fee)", 1, 1),
    "distance_clue": ("signum(miles)", 1, 1),
}


def predict_ratecodes(
    trips: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on labelled trips before ``training_end`` and predict a rate code for all other trips.

    ``row_kind`` is 'missing' for trips without a rate code, and 'test' for later labelled trips,
    which can be used to measure accuracy. The decision tree is trained on counts per combination
    of binned features rather than on individual trips.
    """
    is_train = picked_up_before(training_end) & F.col("ratecode_id").isNotNull()
    features_df = with_features(trips)
    priced_df = Tariffs.fit(features_df.filter(is_train)).apply(
        features_df, "common_fare", by_ratecode=False
    )
    binned_df = priced_df.withColumns(
        {
            name: F.expr(
                f"least(greatest(rint(({expr}) / {step}D) * {step}D, -1), {upper_bound})"
            )
            for name, (expr, step, upper_bound) in _FEATURES.items()
        }
    )
    train_df = materialize(
        binned_df.filter(is_train).groupBy(*_FEATURES, "ratecode_id").count()
    )
    inference_df = binned_df.filter(~is_train)
    if train_df.isEmpty():
        if not inference_df.isEmpty():
            raise ValueError(
                f"no trip before {training_end} has a rate code to learn from"
            )
        predictions_df = inference_df.withColumn("code", F.col("ratecode_id"))
    else:
        predictions_df = _classify(train_df, inference_df)
    return predictions_df.selectExpr(
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_COLUMNS,
        "if(ratecode_id IS NULL, 'missing', 'test') AS row_kind",
        "ratecode_id",
        "int(code) AS predicted_ratecode",
    )


def _classify(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    indexer = StringIndexer(inputCol="ratecode_id", outputCol="label").fit(train_df)
    labels = indexer.labelsArray[0]
    if len(labels) == 1:
        return inference_df.withColumn("code", F.lit(labels[0]))
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    tree = DecisionTreeClassifier(
        weightCol="count", maxDepth=8, maxBins=256, impurity="entropy", seed=0
    ).fit(assembler.transform(indexer.transform(train_df)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="code", labels=labels
    )
    return label_decoder.transform(tree.transform(assembler.transform(inference_df)))


def impute_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rate codes for trips missing one and, for evaluation, all trips from 2025 onward."""
    return predict_ratecodes(Dataset(spark, data_dir).trips())
