"""Predict the probability that a purchase will be returned.

A logistic regression estimates a base risk from discount and shipping time. This is scaled by the
product's ratio of observed to expected returns. The ratio is shrunk toward that of the product
family, so rare and new products get stable estimates. Product effects are stored in a table and
joined at scoring time, so the model does not grow with the catalog.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    exp,
    greatest,
    least,
    lit,
    when,
)

from tillroll.functions.text import split_field
from tillroll.operators.skew import aggregate_by_key
from tillroll.plans.deliveries import has_both_ids
from tillroll.plans.lines import days_to_ship, with_known_discount
from tillroll.plans.purchases import aggregate_purchases
from tillroll.schemas import LINE_KEY
from tillroll.storage.workspace import materialize, materialize_with_aggregate

MAX_SHIPPING_DAYS = 30

# Integer features. Purchases with identical values are collapsed into one weighted training row.
_FEATURES = ("discount", "days_to_ship", "untimed")

# Prior strength: at this many expected returns, a product's history and its family weigh equally.
_PRIOR_RETURNS = 8.0


@dataclass(frozen=True)
class RiskModel:
    """Fitted return risk model: a feature-based base risk with family and product multipliers."""

    base_risk: Column
    family_factors: DataFrame
    product_factors: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "RiskModel":
        """Fit the model on the output of `build_purchase_features`."""
        base_risk = _fit_base_risk(train_df)
        product_stats = materialize(
            train_df.groupBy("family", "product_id").agg(
                count_if("returned").alias("observed"),
                F.sum(base_risk).alias("expected"),
            )
        )
        family_factor = _smoothed_ratio(
            F.sum("observed"), F.sum("expected"), prior=lit(1.0)
        )
        family_factors = aggregate_by_key(
            product_stats, ["family"], family_factor.alias("family_factor")
        )
        product_factor = _smoothed_ratio(
            col("observed"), col("expected"), col("family_factor")
        )
        product_factors = product_stats.join(family_factors, "family").withColumn(
            "factor", product_factor
        )
        return cls(
            base_risk, family_factors, product_factors.select("product_id", "factor")
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a `risk` column in [0, 1] to the output of `build_purchase_features`."""
        factor = coalesce("factor", "family_factor", lit(1.0))
        return (
            features_df.join(self.product_factors, "product_id", "left")
            .join(self.family_factors, "family", "left")
            .select(
                *features_df.columns,
                least(self.base_risk * factor, lit(1.0)).alias("risk")
            )
        )


def return_risk_model(
    lines: DataFrame,
    returns: DataFrame,
    year: int,
    max_shipping_days: int = MAX_SHIPPING_DAYS,
) -> DataFrame:
    """Train on purchases before `year` and return the outcome and `risk` of each one in `year`.

    Args:
        max_shipping_days: Cap on the shipping time feature, so that a mistyped date cannot
            flatten the fitted slope.
    """
    features_df = build_purchase_features(lines, returns, max_shipping_days)
    features_df = materialize(features_df.filter(col("year") <= year))
    model = RiskModel.fit(features_df.filter(col("year") < year))
    return model.score(features_df.filter(col("year") == year)).select(
        *LINE_KEY, "returned", "risk"
    )


def build_purchase_features(
    lines: DataFrame, returns: DataFrame, max_shipping_days: int = MAX_SHIPPING_DAYS
) -> DataFrame:
    """Build one row per purchase: IDs, earliest `year`, product `family`, features and `returned`."""
    shipping_days = F.max(when(days_to_ship() >= 0, days_to_ship()))
    purchases = aggregate_purchases(
        with_known_discount(lines.filter(has_both_ids())),
        returns,
        F.min("year_of_sale").alias("year"),
        _clamp(avg("discount"), 0, 100).alias("discount"),
        _clamp(shipping_days, 0, max_shipping_days).alias("days_to_ship"),
        shipping_days.isNull().cast("int").alias("untimed"),
    )
    # The product ID prefix is the family, e.g. 'PAP' in 'PAP-1000003'.
    return purchases.drop("returned_at").withColumn(
        "family", split_field(col("product_id"), "-", 0)
    )


def _fit_base_risk(train_df: DataFrame) -> Column:
    weighted_df = train_df.groupBy(
        *_FEATURES, col("returned").cast("int").alias("label")
    ).count()
    weighted_df, labels = materialize_with_aggregate(weighted_df, collect_set("label"))
    if len(labels) < 2:
        return lit(float(max(labels, default=0)))
    features = array_to_vector(array(*_FEATURES)).alias("features")
    regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5)
    model = regression.fit(weighted_df.select(features, "label", "count"))
    terms = (
        col(name) * float(coef) for name, coef in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _smoothed_ratio(observed: Column, expected: Column, prior: Column) -> Column:
    return (observed + prior * _PRIOR_RETURNS) / (expected + _PRIOR_RETURNS)


def _clamp(value: Column, low: int, high: int) -> Column:
    """Cast `value` to an integer and clamp it to [`low`, `high`]. Nulls become `low`."""
    return least(greatest(value.try_cast("int"), lit(low)), lit(high))
