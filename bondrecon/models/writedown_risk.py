"""Predict notional write-downs. After a catastrophe, prices drop weeks before the write-down."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from bondrecon.functions.dates import age_in_days
from bondrecon.functions.prices import PAR, array_median
from bondrecon.models.classifier import Scorer
from bondrecon.operators.stacking import union_with_label
from bondrecon.plans.feeds.daily import BOND_DAY_KEY, get_keyed_quotes
from bondrecon.storage.scratch import materialize

HORIZON_DAYS = 182

RISK_SCORER = Scorer(
    features=("discount", "last_discount", "fall", "already_written_down"),
    outcome="written_down",
    score="risk_score",
)

# The current price is the median close over this many days, which is robust to one bad quote.
_RECENT_WINDOW_DAYS = 21
# Beyond this fraction, a larger price drop reflects loss severity more than loss probability.
_PRICE_DROP_THRESHOLD = 0.15


def get_daily_marks(feed: DataFrame) -> DataFrame:
    """Return the maximum ``notional`` and last received positive ``price`` per bond and date."""
    latest_quote = F.max(when(col("mid_price") > 0, struct("received_at", "mid_price")))
    return (
        get_keyed_quotes(feed)
        .groupBy(*BOND_DAY_KEY)
        .agg(
            F.max("notional_outstanding").alias("notional"),
            latest_quote["mid_price"].cast("double").alias("price"),
        )
    )


def build_labelled_examples(marks: DataFrame, cutoff: date) -> DataFrame:
    """Build features up to ``cutoff`` and labels after it, for bonds with a notional that day."""
    age = age_in_days("indication_date", cutoff)

    def value_in_window(column: str, min_age: int, max_age: int) -> Column:
        return when(age.between(min_age, max_age), col(column))

    def latest_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), col("indication_date")))

    def clipped_price_drop(column: str, baseline: Column) -> Column:
        return least(
            greatest(1 - col(column) / baseline, lit(0.0)), lit(_PRICE_DROP_THRESHOLD)
        )

    # The collected lists are bounded: at most one price per day in the window.
    bonds = marks.groupBy("cusip_key").agg(
        F.max(value_in_window("notional", 0, 0)).alias("notional"),
        F.max(value_in_window("notional", 0, HORIZON_DAYS)).alias("earlier_notional"),
        latest_non_null(value_in_window("notional", -HORIZON_DAYS, -1)).alias(
            "later_notional"
        ),
        latest_non_null(value_in_window("price", 0, HORIZON_DAYS)).alias("last_price"),
        array_median(
            collect_list(value_in_window("price", 0, _RECENT_WINDOW_DAYS - 1))
        ).alias("price"),
        array_median(collect_list(value_in_window("price", 0, HORIZON_DAYS))).alias(
            "usual_price"
        ),
    )
    return bonds.filter(isnotnull("notional")).select(
        "cusip_key",
        (col("later_notional") < col("notional"))
        .eqNullSafe(True)
        .alias("written_down"),
        clipped_price_drop("price", lit(PAR)).alias("discount"),
        clipped_price_drop("last_price", lit(PAR)).alias("last_discount"),
        clipped_price_drop("price", col("usual_price")).alias("fall"),
        (col("notional") < col("earlier_notional")).alias("already_written_down"),
    )


def score_writedown_risk(feed: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return each bond's ``risk_score`` at ``cutoff`` and its subsequent ``written_down`` outcome.

    The model is trained on examples from one horizon earlier, the last date whose outcomes were
    known at the cutoff, so no later data leaks into the scores.
    """
    horizon = timedelta(days=HORIZON_DAYS)
    training_cutoff = cutoff - horizon
    in_date_range = col("indication_date").between(
        training_cutoff - horizon, cutoff + horizon
    )
    marks = get_daily_marks(feed.filter(in_date_range))
    examples = materialize(
        union_with_label(
            {
                day: build_labelled_examples(marks, day)
                for day in (training_cutoff, cutoff)
            },
            "cutoff",
        )
    )
    is_scoring_row = col("cutoff") == lit(cutoff)
    scored_df = RISK_SCORER.train_and_score(
        LogisticRegression(regParam=0.01, tol=1e-4),
        training=examples.filter(~is_scoring_row),
        rows=examples.filter(is_scoring_row),
        model_path=model_path,
    )
    return scored_df.select("cusip_key", RISK_SCORER.outcome, RISK_SCORER.score)
