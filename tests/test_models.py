"""Tests that evaluate the models on held-out data."""

import math
from datetime import date
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyarrow.compute import field
from pyspark.ml import PipelineModel
from pyspark.sql.functions import when

from bondrecon.models import queries
from bondrecon.models.peer_groups import assign_peer_groups
from bondrecon.models.spreads import predict_fair_spreads, rated_bonds
from bondrecon.models.writedown_risk import score_writedown_risk
from bondrecon.plans.book.active import Book
from bondrecon.sources.folder import read_table
from tests.support import (
    assert_tables_equal,
    collect_column,
    expected_table,
    make_df_from_tuples,
)

NEW_YEAR = date(2024, 1, 1)
CUTOFF = date(2023, 12, 22)


def compute_roc_auc(pairs):
    """Compute the area under the ROC curve from (label, score) pairs."""
    positives, negatives = (
        [score for label, score in pairs if label is c] for c in (True, False)
    )
    return np.mean((np.sign(np.subtract.outer(positives, negatives)) + 1) / 2)


def test_fair_spread_model_scores_all_holdout_bonds(spark, data_dir):
    predictions_df = queries.fair_spread_model(spark, data_dir)
    holdout = expected_table(data_dir, "rated_bonds").filter(
        field("inception_date") >= NEW_YEAR
    )
    columns = ["instrument_id", "annual_spread_pct"]
    assert_tables_equal(
        predictions_df.drop("predicted_spread"), holdout.select(columns)
    )
    assert all(map(math.isfinite, collect_column(predictions_df, "predicted_spread")))


def test_fair_spread_model_beats_mean_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    bonds_df = rated_bonds(Book.read(spark, sample_dir))
    actuals = {
        bond.instrument_id: float(bond.annual_spread_pct) for bond in bonds_df.collect()
    }
    masked = when(
        bonds_df.inception_date < NEW_YEAR, bonds_df.annual_spread_pct
    ).otherwise(999)
    predictions = predict_fair_spreads(
        bonds_df.withColumn("annual_spread_pct", masked),
        NEW_YEAR,
        str(tmp_path / "model"),
    ).collect()

    train = expected_table(sample_dir, "rated_bonds").filter(
        field("inception_date") < NEW_YEAR
    )
    train_mean = fmean(train["annual_spread_pct"].to_pylist())
    total_abs_error = sum(abs(actuals[key] - spread) for key, _, spread in predictions)
    assert total_abs_error < 0.4 * sum(
        abs(actuals[key] - train_mean) for key, _, _ in predictions
    )

    edge_cases_df = spark.createDataFrame(
        [(1e11, date(9999, 12, 31), "Meteor", None), (None, None, None, "")],
        "expected_loss_pct double, inception_date date, peril string, trigger_type string",
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    assert all(
        map(
            math.isfinite,
            collect_column(model.transform(edge_cases_df), "predicted_spread"),
        )
    )


def test_writedown_risk_returns_expected_labels_and_valid_scores(spark, data_dir):
    scored_df = queries.writedown_risk_model(spark, data_dir)
    assert_tables_equal(
        scored_df.drop("risk_score"), expected_table(data_dir, "writedown_outcomes")
    )
    assert all(0 <= score <= 1 for score in collect_column(scored_df, "risk_score"))


def test_writedown_risk_exceeds_roc_auc_threshold(spark, large_dir):
    scored_df = queries.writedown_risk_model(spark, large_dir)
    assert (
        compute_roc_auc(scored_df.select("written_down", "risk_score").collect()) > 0.8
    )


def test_writedown_risk_scores_ignore_data_after_cutoff(spark, sample_dir, tmp_path):
    def get_scores(df, model_name):
        scored_df = score_writedown_risk(df, CUTOFF, str(tmp_path / model_name))
        return dict(scored_df.select("cusip_key", "risk_score").collect())

    quotes_df = read_table(spark, sample_dir, "quotes_swissre")
    scores_at_cutoff = get_scores(
        quotes_df.where(quotes_df.indication_date <= CUTOFF), "then"
    )
    assert len(set(scores_at_cutoff.values())) > 10
    assert get_scores(quotes_df, "now") == pytest.approx(scores_at_cutoff)


def test_writedown_risk_is_constant_without_positive_labels(spark, tmp_path):
    quotes = [(cusip, day, 5, 90) for cusip in "AB" for day in ("2023-06-23", CUTOFF)]
    columns = "cusip indication_date notional_outstanding mid_price"
    scored_df = score_writedown_risk(
        make_df_from_tuples(spark, "quotes_swissre", columns, *quotes),
        CUTOFF,
        str(tmp_path),
    )
    assert collect_column(scored_df, "risk_score") == [0.25, 0.25]


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_peer_groups_are_compact_with_correct_centroid_distances(spark, data_dir):
    bonds = (
        expected_table(data_dir, "rated_bonds")
        .to_pandas()
        .dropna(subset="principal_amount")
    )
    bonds = bonds[bonds.principal_amount > 0]
    features = bonds[["principal_amount", "annual_spread_pct", "expected_loss_pct"]]
    log_features = np.log(features.to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    result = (
        queries.bond_peer_groups(spark, data_dir).orderBy("instrument_id").toPandas()
    )
    assert result.instrument_id.tolist() == bonds.instrument_id.tolist()
    assert set(result.peer_group) == set(range(8))
    centroids = np.array(
        [points[result.peer_group == group].mean(axis=0) for group in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    expected_squared_distances = squared_distances[result.index, result.peer_group]
    assert result.squared_distance.tolist() == pytest.approx(expected_squared_distances)
    assert np.mean(squared_distances.argmin(axis=1) == result.peer_group) >= 0.95
    assert result.squared_distance.mean() <= 1.5


@pytest.mark.parametrize("distinct", [0, 1, 3, 9])
def test_peer_group_count_is_capped_by_distinct_bond_count(spark, distinct):
    principals = [100 + n**8 for n in range(distinct)]
    rows = [
        (n, principal, 5, 2)
        for n, principal in enumerate(principals + principals[:1] * 300)
    ]
    schema = "instrument_id int, principal_amount int, annual_spread_pct int, expected_loss_pct int"
    groups = collect_column(
        assign_peer_groups(spark.createDataFrame(rows, schema)), "peer_group"
    )
    assert len(groups) == len(rows)
    assert set(groups) == set(range(min(distinct, 8)))
