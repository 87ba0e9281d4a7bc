"""Entry points that train and apply the models on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.models import behaviour, loan_default, merchant_category, unusual
from feedlake.sources.dataset import Dataset


def loan_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's probability of default and log the holdout metrics."""
    scores = loan_default.score_loans(Dataset(spark, data_dir).table("loans"))
    loan_default.report_metrics(scores)
    return scores


def merchant_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card transaction's predicted category and log the holdout accuracy."""
    predictions = merchant_category.impute_categories(
        Dataset(spark, data_dir).table("transactions")
    )
    merchant_category.report_accuracy(predictions)
    return predictions


def customer_behaviour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four groups by channel usage."""
    return behaviour.cluster_customers(
        *Dataset(spark, data_dir).stored("transactions", "accounts")
    )


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction against its account and segment baselines for fraud review."""
    tables = Dataset(spark, data_dir).stored("transactions", "accounts", "customers")
    return unusual.score_transactions(*tables)
