"""Queries for detecting, reviewing and investigating anomalous debits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.detectors import local_outliers, vote
from tallyweir.detectors.boundary import Boundary
from tallyweir.detectors.isolation import IsolationForest
from tallyweir.detectors.local_outliers import EXACT_LIMIT
from tallyweir.jobs import anomalies
from tallyweir.operators import review, similar_amounts
from tallyweir.plans.books import Books, job_inputs
from tallyweir.sources.scratch import materialize_with_cleanup, materialize
from tallyweir.sources.warehouse import Warehouse


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 17 features per debit that compare it with the account's usual spending."""
    return Books(spark, data_dir).debit_features


def _build_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = vote.standardize(Books(spark, data_dir).stored_debit_features)
    return vectors


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score debits with an isolation forest and flag the most anomalous 5%."""
    vectors = _build_feature_vectors(spark, data_dir)
    _, scores = IsolationForest.fit(vectors).calibrate(vectors)
    return scores


def one_class_boundary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-class decision boundary and flag the 5% of debits that fall outside it."""
    vectors = _build_feature_vectors(spark, data_dir)
    _, scores = Boundary.fit(vectors).calibrate(vectors)
    return scores.drop(Boundary.measure)


def local_outlier_factors(
    spark: SparkSession, data_dir: str, exact_limit: int = EXACT_LIMIT
) -> DataFrame:
    """Compute each debit's local outlier factor (LOF) within its account and flag the most anomalous 5%.

    Accounts with more than ``exact_limit`` debits use approximate nearest neighbour search.
    """
    return local_outliers.score(
        _build_feature_vectors(spark, data_dir), exact_limit=exact_limit
    )


def _detect_and_store_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None, exact_limit: int
) -> DataFrame:
    with job_inputs(spark, data_dir, output_dir, keep=["description"]) as (
        views,
        warehouse,
    ):
        return anomalies.detect(views.stored_debit_features, warehouse, exact_limit)


def _materialize_ensemble_scores(
    spark: SparkSession, data_dir: str, exact_limit: int
) -> DataFrame:
    views = Books(spark, data_dir)
    return materialize_with_cleanup(
        spark,
        "votes",
        lambda: vote.detect(views.stored_debit_features, exact_limit).scored,
    )


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exact_limit: int = EXACT_LIMIT,
) -> DataFrame:
    """Score debits with three detectors, flag them by majority vote, and write the results and summaries."""
    return _detect_and_store_anomalies(spark, data_dir, output_dir, exact_limit).drop(
        "description"
    )


def top_anomalies(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 0,
    min_votes: int = vote.MAJORITY,
    count: int = 10,
    exact_limit: int = EXACT_LIMIT,
) -> DataFrame:
    """Return each account's top ``count`` detected anomalies, with account-level summary metrics."""
    return vote.top_alerts(
        _materialize_ensemble_scores(spark, data_dir, exact_limit),
        min_score,
        min_votes,
        count,
    )


def anomaly_review_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_score: float = 50,
    min_votes: int = 1,
) -> DataFrame:
    """List all detected anomalies by score with their descriptions, and total those that meet both thresholds."""
    return vote.review_list(
        _detect_and_store_anomalies(spark, data_dir, output_dir, EXACT_LIMIT),
        min_score,
        min_votes,
    )


def anomaly_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build anomaly score histograms per account, with 30 bins for all debits and 20 for flagged debits."""
    return vote.score_histogram(
        _materialize_ensemble_scores(spark, data_dir, EXACT_LIMIT)
    )


def flagged_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debits listed in ``anomaly_labels``, with their review label and note."""
    debit_columns = (
        "entry_id",
        "account_id",
        "tx_id",
        "date_operation",
        "year_month",
        "category",
        "debit",
    )
    return Books(spark, data_dir).flagged.select(*debit_columns, "label", "note")


def flagged_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each account's flagged debits by category."""
    return review.rank_category_totals(Books(spark, data_dir).flagged)


def flagged_monthly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flagged debits per account and month, with an alert band."""
    views = Books(spark, data_dir)
    return review.compute_monthly_flag_rate(
        review.get_debits_with_flag(views.cleaned, views.table("anomaly_labels"))
    )


def similar_amount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flagged debit, count the account's debits of a similar amount and list the first five."""
    views = Books(spark, data_dir)
    debits = review.get_debits_with_flag(views.cleaned, views.table("anomaly_labels"))
    columns = (
        "entry_id",
        "account_id",
        "date_operation",
        "tx_type",
        "debit",
        "is_flagged",
    )
    debits = materialize(debits.select(*columns), "debits")
    return similar_amounts.find_similar_debits(debits.filter("is_flagged"), debits)


def sample_safe_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 200 routine, unflagged debits per account as negative examples for the supervised model."""
    views = Books(spark, data_dir)
    return review.safe_negatives(views.categorized, views.table("anomaly_labels"))


def train_supervised_anomaly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a supervised anomaly classifier on reviewed debits and score every debit."""
    with job_inputs(spark, data_dir, output_dir, keep=["tx_id"]) as (views, warehouse):
        transactions = views.stored_categorized
        anomaly_labels = review.disable_broadcast(views.table("anomaly_labels"))
        examples = review.get_flagged_debits(
            transactions, anomaly_labels
        ), review.safe_negatives(transactions, anomaly_labels)
        return anomalies.train_supervised(
            views.stored_debit_features, *examples, warehouse
        )


def investigate_flagged_debits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add context and a verdict to each account's ten largest flagged debits, and write a report per account."""
    with job_inputs(spark, data_dir, output_dir, keep=["tx_id"]) as (views, warehouse):
        return anomalies.investigate(
            views.stored_categorized, views.table("anomaly_labels"), warehouse
        )


def investigation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Investigate the flagged debits and return the investigated and escalated counts per account."""
    warehouse = Warehouse(spark, output_dir)
    investigate_flagged_debits(spark, data_dir, warehouse.root)
    return warehouse.read("investigation_report")
