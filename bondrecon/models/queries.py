"""Train and apply the models on a directory of Parquet tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from bondrecon.defaults import REPORT_DATE
from bondrecon.models import spreads
from bondrecon.models.peer_groups import assign_peer_groups
from bondrecon.models.writedown_risk import score_writedown_risk
from bondrecon.plans.book.active import Book
from bondrecon.sources.folder import read_table, read_tables
from bondrecon.sources.schemas import BROKER_FEEDS
from bondrecon.storage.scratch import create_scratch_dir

# The classifiers are backtested from this long before the report date, so outcomes are known.
BACKTEST_PERIOD = timedelta(weeks=27)


def spread_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of booked spread on expected loss for each peril."""
    return spreads.fit_spread_curves(spreads.rated_bonds(Book.read(spark, data_dir)))


def fair_spread_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return booked and predicted spreads for this year's bonds, training on earlier bonds."""
    bonds = spreads.rated_bonds(Book.read(spark, data_dir))
    return spreads.predict_fair_spreads(
        bonds, date(as_of.year, 1, 1), _model_path(spark)
    )


def writedown_risk_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each bond's write-down risk half a year before ``as_of``, with the actual outcome."""
    quotes = read_table(spark, data_dir, "quotes_swissre")
    return score_writedown_risk(quotes, as_of - BACKTEST_PERIOD, _model_path(spark))


def bond_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the active bonds into eight peer groups by size, risk and spread."""
    return assign_peer_groups(spreads.rated_bonds(Book.read(spark, data_dir)))


def _model_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'model')}/model"
