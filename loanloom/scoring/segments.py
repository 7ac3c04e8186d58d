"""Borrower segments for portfolio strategy: k-means on credit score, amount borrowed and number of loans."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.expressions import aliased_columns, total
from loanloom.operators.lineage import checkpoint
from loanloom.operators.relational import create_small_dataframe
from loanloom.sources.warehouse import Warehouse

SEGMENTS_TABLE = "models.borrower_segments"
NUM_SEGMENTS = 8

_FEATURES = {
    "credit_score": "double(credit_score)",
    "log_disbursed": "ln(disbursed)",
    "log_loans": "ln(loans)",
}
_MODEL_SCHEMA = "segment int, feature string, standardised_mean double, feature_mean double, feature_scale double"
# K-means converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.015
_SEED = 7


def borrower_segments(
    warehouse: Warehouse,
    facts: DataFrame,
    customers: DataFrame,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Assign a `segment` to each borrower with a credit score, and save the centroids and scaling parameters."""
    scores = customers.groupBy("customer_id").agg(
        *aliased_columns(credit_score="max(credit_score)")
    )
    loan_totals = facts.groupBy("customer_id").agg(
        *aliased_columns(loans="count(*)", disbursed=total("loan_amount"))
    )
    borrowers = checkpoint(
        scores.join(loan_totals, "customer_id").where(
            "credit_score IS NOT NULL AND disbursed > 0"
        )
    )
    scaling = _fit_scaler(borrowers)
    if scaling is None:
        warehouse.replace(
            SEGMENTS_TABLE, create_small_dataframe(warehouse.spark, [], _MODEL_SCHEMA)
        )
        return borrowers.selectExpr("*", "0 AS segment")
    standardised = (
        f"({_FEATURES[name]} - {mean}D) / {scale}D"
        for name, (mean, scale) in scaling.items()
    )
    features_df = borrowers.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(standardised)})"))
    )
    model = KMeans(
        k=segments, predictionCol="segment", maxIter=100, tol=_TOLERANCE, seed=_SEED
    ).fit(features_df)
    centroid_rows = [
        (segment, name, float(coordinate), *scaling[name])
        for segment, centroid in enumerate(model.clusterCenters())
        for name, coordinate in zip(_FEATURES, centroid)
    ]
    warehouse.replace(
        SEGMENTS_TABLE,
        create_small_dataframe(warehouse.spark, centroid_rows, _MODEL_SCHEMA).coalesce(
            1
        ),
    )
    return model.transform(features_df).drop("features")


def _fit_scaler(borrowers: DataFrame) -> dict[str, tuple[float, float]] | None:
    """Return each feature's mean and standard deviation, or None for empty input. Constant features scale to 0."""
    stat_exprs = {
        name: f"IF(min({expr}) = max({expr}), array(min({expr}), 1D), array(avg({expr}), stddev_pop({expr})))"
        for name, expr in _FEATURES.items()
    }
    scaling = {
        name: tuple(stats)
        for name, stats in borrowers.agg(*aliased_columns(**stat_exprs))
        .first()
        .asDict()
        .items()
    }
    return None if None in scaling["credit_score"] else scaling
