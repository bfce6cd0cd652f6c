"""Predict order returns with a logistic regression on features aggregated from order lines."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    map_from_arrays,
    nvl,
    pmod,
    sort_array,
    xxhash64,
)

from tillhouse.functions.measures import alias_metrics, shipping_days, total
from tillhouse.functions.ratios import quotient
from tillhouse.operators.numbering import with_running_total
from tillhouse.sources.release import Release
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.target import Target
from tillhouse.staging.enrich import returned_orders, with_returned

log = logging.getLogger(__name__)

SCORES = Table(
    "return_risk_scores",
    {"order_id": "string", "returned": "boolean", "return_risk": "double"},
)
QUALITY = Table(
    "return_risk_quality",
    {
        "order_count": "bigint",
        "returned_share": "double",
        "mean_risk": "double",
        "area_under_roc": "double",
    },
)

# Each value of these columns is encoded as a binary feature using feature hashing.
CATEGORICAL_COLUMNS = ("category", "segment", "ship_mode")
NUM_HASH_FEATURES = 2**14
# Knots, in days, for the piecewise shipping delay features. Each knot gets its own coefficient.
DELAY_KNOTS = (0, 5, 10, 30)
# Enough L2 regularization to keep the fit stable when features are rare or collinear.
RIDGE_PENALTY = 1e-3


def score_orders(order_lines: DataFrame, returns: DataFrame, year: int) -> DataFrame:
    """Predict `return_risk` for each order in `year`, training on prior years. Orders use their earliest line date."""
    # Collect hashed feature indices instead of raw values to bound both the per-order set and the model size.
    feature_indices = (
        pmod(xxhash64(lit(column), column), lit(NUM_HASH_FEATURES))
        for column in CATEGORICAL_COLUMNS
    )
    categorical_features = sort_array(concat(*map(collect_set, feature_indices))).cast(
        "array<string>"
    )
    numeric_features = _numeric_features()
    orders = (
        order_lines.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.year(F.min("order_date")).alias("year"),
            categorical_features.alias("labels"),
            *alias_metrics(numeric_features),
        )
        .filter(col("year") <= year)
    )
    orders = materialize(
        with_returned(orders, returned_orders(returns)), "order-features"
    )
    risk = _fit_risk_model(orders.filter(col("year") < year), list(numeric_features))
    return orders.filter(col("year") == year).select(
        "order_id", "returned", risk.alias("return_risk")
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the order count, actual return rate, mean predicted risk and exact ROC AUC."""
    counts_by_score = scores.groupBy("return_risk").agg(
        count_if("returned").cast("double").alias("returned"),
        count_if(~col("returned")).cast("double").alias("kept"),
        F.sum("return_risk").alias("risk"),
    )
    concordant_pairs = col("returned") * (col("kept_so_far") - col("kept") / 2)
    order_count = total("returned") + total("kept")
    return with_running_total(
        counts_by_score, ["return_risk"], "kept", "kept_so_far"
    ).agg(
        order_count.cast("bigint").alias("order_count"),
        quotient(F.sum("returned"), order_count).alias("returned_share"),
        quotient(F.sum("risk"), order_count).alias("mean_risk"),
        quotient(F.sum(concordant_pairs), F.sum("returned") * F.sum("kept")).alias(
            "area_under_roc"
        ),
    )


def publish_scores(
    order_lines: DataFrame, returns: DataFrame, year: int, target: Target
) -> Release:
    """Publish the risk scores for `year` and their evaluation metrics."""
    with target.draft() as draft:
        draft.replace(SCORES, score_orders(order_lines, returns, year))
        draft.replace(QUALITY, evaluate_scores(draft.read(SCORES)))
    log.info(
        "Area under the ROC curve for %d: %s.",
        year,
        draft.read(QUALITY).first().area_under_roc,
    )
    return draft


def _numeric_features() -> dict[str, Column]:
    """Return per-order aggregates. Log transforms limit the effect of outliers such as huge orders or mistyped dates."""
    delay = F.max(shipping_days())
    features = {
        "discount": F.max("discount"),
        "size": F.log(count("*")),
        **{
            f"delay_beyond_{days}": log1p(greatest(delay - days, lit(0)))
            for days in DELAY_KNOTS
        },
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def _fit_risk_model(orders: DataFrame, numeric_cols: list[str]) -> Column:
    """Fit the model on `orders` and return the predicted probability as a column expression."""
    order_count, returned_count = orders.agg(count("*"), count_if("returned")).first()
    if returned_count in (0, order_count):
        # Training requires both classes, so fall back to the Laplace-smoothed return rate.
        return lit((returned_count + 1) / (order_count + 2))
    vectorizer = CountVectorizer(
        inputCol="labels", outputCol="flags", vocabSize=NUM_HASH_FEATURES
    ).fit(orders)
    train_df = VectorAssembler(
        inputCols=[*numeric_cols, "flags"], outputCol="features"
    ).transform(vectorizer.transform(orders))
    train_df = train_df.select(
        "features", col("returned").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY).fit(train_df)
    weights = dict(
        zip(
            [*numeric_cols, *vectorizer.vocabulary],
            model.coefficients.tolist(),
            strict=True,
        )
    )
    numeric_log_odds = sum(
        (col(name) * weights.pop(name) for name in numeric_cols), lit(model.intercept)
    )
    categorical_weights = map_from_arrays(
        lit(list(weights)), lit(list(weights.values()))
    )
    log_odds = aggregate(
        "labels",
        numeric_log_odds,
        lambda acc, feature: acc + nvl(categorical_weights[feature], lit(0.0)),
    )
    return 1 / (1 + exp(-log_odds))
