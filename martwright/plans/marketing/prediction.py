"""Predict a segment for every paying customer from their payment behaviour.

The baseline rule picks the segment whose median of per-customer mean payments is nearest to the customer's own mean.
A logistic regression with more features replaces it only when significantly better on a validation set held out from
the training split. The regression is fitted regardless of dataset size, unless its training examples contain fewer
than two classes.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.plans.marketing.models import SEGMENTS
from martwright.session import materialize

# Labelled customers are assigned to a split by the first hex digit of the MD5 hash of their ID.
_TEST_BUCKETS = tuple("0123")
_VALIDATION_BUCKETS = tuple("456")


def predict_segments(transactions: DataFrame, segments: DataFrame) -> DataFrame:
    """Return `split` (train, test or unlabelled), `known_segment` and `predicted_segment` per paying customer.

    Test labels are held out so they can measure accuracy. Predictions are null if there are no training customers.
    """
    split = F.when(F.isnull("known_segment"), "unlabelled").when(
        _hash_bucket().isin(*_TEST_BUCKETS), "test"
    )
    labelled = _build_payment_features(transactions).join(
        _get_segment_labels(segments), "customer_id", "left"
    )
    customers = materialize(labelled.withColumn("split", split.otherwise("train")))

    segment_medians = _collect_segment_medians(customers.where(_is_training()))
    scored = customers.withColumn(
        "by_rule",
        _nearest_segment({row.known_segment: row.median for row in segment_medians}),
    )
    prediction_column = "by_rule"
    if sum(row.has_examples for row in segment_medians) > 1:
        scored = _add_regression_predictions(scored)
        if _is_regression_significantly_better(
            scored.where(_is_training() & _is_validation())
        ):
            prediction_column = "by_regression"
    return scored.select(
        "customer_id",
        "split",
        "known_segment",
        F.col(prediction_column).alias("predicted_segment"),
    )


def _hash_bucket() -> Column:
    return F.left(F.md5("customer_id"), F.lit(1))


def _is_training() -> Column:
    return F.col("split") == "train"


def _is_validation() -> Column:
    return _hash_bucket().isin(*_VALIDATION_BUCKETS)


def _build_payment_features(transactions: DataFrame) -> DataFrame:
    """Build per-customer features. Amounts are asinh-transformed because they are skewed and can be negative."""
    mean_amount = F.avg("amount_usd").cast("double")
    features = F.array(
        F.asinh(mean_amount),
        F.avg(F.asinh(F.abs("amount_usd"))),
        F.log(F.count("*")),
        F.count_if("is_refund") / F.count("*"),
    )
    payments = transactions.dropna(subset=["customer_id", "amount_usd"])
    return payments.groupBy("customer_id").agg(
        mean_amount.alias("mean_amount"), features.alias("features")
    )


def _get_segment_labels(segments: DataFrame) -> DataFrame:
    """Return labels for customers with exactly one distinct valid segment."""
    valid_segments = segments.where(F.col("segment").isin(*SEGMENTS))
    labels = valid_segments.groupBy("customer_id").agg(
        F.min("segment").alias("known_segment"), F.max("segment").alias("other")
    )
    return labels.where(F.col("known_segment") == F.col("other")).drop("other")


def _collect_segment_medians(train_df: DataFrame) -> list:
    """Collect at most one row per segment, with the `median` of its customers' mean payments.

    `has_examples` is true if the segment has customers outside the validation set to fit on.
    """
    lower = F.percentile_approx("mean_amount", 0.5)
    upper = -F.percentile_approx(-F.col("mean_amount"), 0.5)
    medians = train_df.groupBy("known_segment").agg(
        F.bool_or(~_is_validation()).alias("has_examples"),
        ((lower + upper) / 2).alias("median"),
    )
    return medians.collect()


def _nearest_segment(medians: dict[str, float]) -> Column:
    if not medians:
        return F.lit(None).cast("string")
    distances = [
        F.struct(
            F.abs(F.col("mean_amount") - median).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, median in medians.items()
    ]
    return F.array_min(F.array(*distances))["segment"]


def _add_regression_predictions(customers: DataFrame) -> DataFrame:
    segment_names = F.lit(list(SEGMENTS))
    examples = customers.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.array_position(segment_names, F.col("known_segment")) - 1,
        }
    )
    model = LogisticRegression(maxIter=25, regParam=1e-3).fit(
        examples.where(_is_training() & ~_is_validation())
    )
    return model.transform(examples).withColumn(
        "by_regression", F.get(segment_names, F.col("prediction").cast("int"))
    )


def _is_regression_significantly_better(validation_df: DataFrame) -> bool:
    """Run a sign test on customers that exactly one model classifies correctly, at a two-standard-error threshold."""
    rule_is_correct, regression_is_correct = (
        F.col(column) == F.col("known_segment")
        for column in ("by_rule", "by_regression")
    )
    wins, losses = validation_df.agg(
        F.count_if(regression_is_correct & ~rule_is_correct),
        F.count_if(rule_is_correct & ~regression_is_correct),
    ).head()
    return wins - losses > 2 * math.sqrt(wins + losses)
