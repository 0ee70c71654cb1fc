"""Estimate a bond's fair spread from its risk."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from bondrecon.functions.text import normalize_text
from bondrecon.plans.book.active import Book
from bondrecon.storage.scratch import materialize

# Clip inputs to a plausible range so that a data entry error cannot cause an extreme prediction.
_FEATURES_SQL = """
    SELECT *,
           ln(least(greatest(expected_loss_pct, 0.01), 100)) AS log_loss,
           log_loss * log_loss AS log_loss_squared,
           least(greatest(datediff(inception_date, DATE '{cutoff}') / 365, -10), 2) AS year,
           upper(rtrim(peril)) AS peril_key,
           upper(rtrim(trigger_type)) AS trigger_key
    FROM __THIS__
"""
_FEATURE_COLUMNS = ["log_loss", "log_loss_squared", "year", "peril_key", "trigger_key"]
_PREDICTION_SQL = (
    "SELECT *, exp(least(log_spread, ln(1000))) AS predicted_spread FROM __THIS__"
)

# Feature hashing bounds the model size regardless of cardinality and handles unseen categories.
_NUM_HASHED_FEATURES = 512
_RIDGE_PENALTY = 1e-3


def rated_bonds(book: Book) -> DataFrame:
    """Return the unambiguous active bonds with a positive spread and expected loss."""
    is_rated = (col("annual_spread_pct") > 0) & (col("expected_loss_pct") > 0)
    return book.unambiguous_bonds().filter(is_rated)


def fit_spread_curves(bonds: DataFrame, min_bonds: int = 3) -> DataFrame:
    """Fit a least-squares line of spread on expected loss per peril. Undefined values are null."""
    spread = "annual_spread_pct"
    loss = "expected_loss_pct"

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    can_fit = (count("*") >= min_bonds) & has_variance(loss)
    return bonds.groupBy(normalize_text("peril").alias("peril")).agg(
        count("*").alias("bonds"),
        when(can_fit, regr_intercept(spread, loss)).alias("intercept"),
        when(can_fit, regr_slope(spread, loss)).alias("slope"),
        when(can_fit & has_variance(spread), regr_r2(spread, loss)).alias("r_squared"),
    )


def train_fair_spread_model(bonds: DataFrame, cutoff: date) -> PipelineModel:
    """Train the ``predicted_spread`` model in a single pass on bonds incepted before ``cutoff``.

    Peril, trigger and market drift have multiplicative effects on the spread for a given expected
    loss, so the regression target is the log spread.
    """
    pipeline = Pipeline(
        stages=[
            SQLTransformer(statement=_FEATURES_SQL.format(cutoff=cutoff.isoformat())),
            FeatureHasher(
                inputCols=_FEATURE_COLUMNS,
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            ),
            LinearRegression(
                predictionCol="log_spread", solver="normal", regParam=_RIDGE_PENALTY
            ),
            SQLTransformer(statement=_PREDICTION_SQL),
        ]
    )
    training_df = bonds.filter(col("inception_date") < lit(cutoff))
    return pipeline.fit(training_df.withColumn("label", log("annual_spread_pct")))


def predict_fair_spreads(bonds: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on bonds incepted before ``cutoff``, save the model, and apply it to the later ones.

    If there are no training rows, no model is saved and every ``predicted_spread`` is null.
    """
    output_columns = ["instrument_id", "annual_spread_pct"]
    bonds = materialize(
        bonds.select(
            *output_columns,
            "expected_loss_pct",
            "inception_date",
            "peril",
            "trigger_type"
        )
    )
    is_recent = col("inception_date") >= lit(cutoff)
    recent_df = bonds.filter(is_recent)
    if bonds.filter(~is_recent).isEmpty():
        return recent_df.select(
            *output_columns, lit(None).cast("double").alias("predicted_spread")
        )
    train_fair_spread_model(bonds, cutoff).save(model_path)
    return (
        PipelineModel.load(model_path)
        .transform(recent_df)
        .select(*output_columns, "predicted_spread")
    )
