"""Purchase propensity: the probability that a viewed product is purchased within 30 minutes."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, log2, unix_micros, when

from shoptrail.functions.clock import seconds_between, utc_midnight
from shoptrail.functions.money import is_finite_positive
from shoptrail.operators.counts import counts_by_kind
from shoptrail.operators.events import filter_successful
from shoptrail.operators.ordering import order_within_keys, last_of, sum_of
from shoptrail.plans.inputs import read_archived_events
from shoptrail.plans.models import TRAINING_CUTOFF
from shoptrail.schemas import DEVICE_FIELDS, VISITOR_PRODUCT_KEYS
from shoptrail.sources.scratch import resolve_job_folder, materialize

CONVERSION_WINDOW = timedelta(minutes=30)

# Pseudo-counts used to smooth each visitor's purchase rate.
PRIOR_VIEWS, PRIOR_PURCHASES = 15, 2

_VIEW_FEATURES = (*DEVICE_FIELDS, "product_category", "product_section")
FEATURES = (*_VIEW_FEATURES, "price_band", "buying_band")


def _log_bucket(value: Column, per_doubling: int) -> Column:
    return floor(log2(value) * per_doubling).cast("string")


def build_labelled_views(
    events: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return each view with its ``FEATURES`` and a ``label`` for whether it led to a purchase.

    Features use only the view and the visitor's earlier events. Any ``history`` is pre-aggregated
    to one row per visitor. Features and labels are computed with a single shuffle by visitor.
    """
    is_purchase = col("is_purchase")
    timestamp = col("timestamp")
    price_band = when(
        is_finite_positive("product_price"),
        _log_bucket(col("product_price"), per_doubling=2),
    )
    feature_rows = events.select(
        *(
            *VISITOR_PRODUCT_KEYS,
            "timestamp",
            "is_purchase",
            "event_id",
            *_VIEW_FEATURES,
        ),
        price_band.alias("price_band"),
        (~is_purchase).cast("bigint").alias("total_views"),
        is_purchase.cast("bigint").alias("total_purchases"),
        (-unix_micros(timestamp)).alias("backwards"),
    )
    if history is not None:
        history_totals = history.groupBy("user_id").agg(*counts_by_kind())
        feature_rows = feature_rows.unionByName(
            history_totals, allowMissingColumns=True
        )

    # To avoid leakage, events with the same timestamp all use the rate from before that timestamp.
    purchase_rate = (col("purchases") + PRIOR_PURCHASES) / (col("views") + PRIOR_VIEWS)
    first_event_rate = when(~timestamp.eqNullSafe(col("previous_time")), purchase_rate)
    is_converted = (
        seconds_between(timestamp, "next_purchase") <= CONVERSION_WINDOW.total_seconds()
    )
    return (
        order_within_keys(
            feature_rows, ["user_id"], ["timestamp", "is_purchase", "event_id"]
        )
        .look_back(
            views=sum_of("total_views"),
            purchases=sum_of("total_purchases"),
            previous_time=last_of(timestamp),
        )
        .look_back(shared_rate=last_of(first_event_rate))
        .within(["product_id"], ["backwards", "total_views", "event_id"])
        .look_back(next_purchase=last_of(when(is_purchase, timestamp)))
        .rows()
        .filter(~is_purchase)
        .withColumn(
            "buying_band",
            _log_bucket(coalesce(first_event_rate, "shared_rate"), per_doubling=3),
        )
        .select(
            "event_id",
            is_converted.eqNullSafe(True).cast("int").alias("label"),
            *FEATURES,
        )
    )


def _hash_features(examples: DataFrame) -> DataFrame:
    """Hash the features. This needs no fitting and does not fail on null or unseen values."""
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**12
    )
    return hasher.transform(examples)


def train_propensity_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression.

    All features are categorical, so identical examples are aggregated into weighted rows and the
    cost of a solver iteration does not grow with traffic.
    """
    example_counts = examples.groupBy(*FEATURES, "label").count()
    # Add one featureless example per class so the fit is defined even if a class is missing.
    labels = examples.sparkSession.range(0, 2, numPartitions=1)
    prior = labels.select(col("id").cast("int").alias("label"), lit(1).alias("count"))
    training_set = materialize(
        example_counts.unionByName(prior, allowMissingColumns=True), "training-set"
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=50, tol=1e-4
    )
    return regression.fit(_hash_features(training_set))


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return each example's ``label`` and ``score``, the predicted purchase probability."""
    probability = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(_hash_features(examples)).select(
        "event_id", "label", probability
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on events before ``cutoff``, save the model, and score the remaining views."""
    events = filter_successful(
        read_archived_events(spark, data_dir), *VISITOR_PRODUCT_KEYS, "timestamp"
    )
    is_train = col("timestamp") < utc_midnight(cutoff)
    train_events = events.filter(is_train)
    test_events = events.filter(~is_train)
    model_path = resolve_job_folder(spark, output, "propensity-model")
    train_propensity_model(build_labelled_views(train_events)).save(model_path)
    return score(
        LogisticRegressionModel.load(model_path),
        build_labelled_views(test_events, history=train_events),
    )
