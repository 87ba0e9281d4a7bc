"""Tests for model quality on holdout data and for holdout leakage into training."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr

from feedlake.models import queries
from feedlake.models.behaviour import CHANNEL_SHARES, cluster_customers
from feedlake.models.loan_default import report_metrics, score_loans
from feedlake.models.merchant_category import impute_categories, report_accuracy
from feedlake.models.unusual import score_transactions
from feedlake.scaling.joins import has_hot_key
from feedlake.scaling.scratch import materialize
from feedlake.scaling.sizes import BLOCK_ROWS_SETTING
from feedlake.schemas import ACCOUNTS, CUSTOMERS, LOANS, TRANSACTIONS
from feedlake.session import session_settings
from feedlake.sources.dataset import Dataset
from tests.compare import assert_matches_sql
from tests.helpers import (
    to_multiset,
    get_max_partition_fraction,
    logged_events,
    create_dataframe,
    sum_task_metric,
)

CHANNEL_SHARES_SQL = """
SELECT customerid, avg(if(channel = 'POS', 1, 0)) AS pos_share,
       avg(if(channel IN ('Online', 'Mobile'), 1, 0)) AS digital_share,
       avg(if(channel IN ('ATM', 'Branch'), 1, 0)) AS cash_share,
       avg(if(channel = 'Automated', 1, 0)) AS automated_share
FROM bank_transactions JOIN (SELECT DISTINCT accountid, customerid FROM bank_accounts)
USING (accountid) WHERE customerid IS NOT NULL GROUP BY ALL"""


def area_under_roc(loans_pdf) -> float:
    positive_scores, negative_scores = (
        loans_pdf.score[loans_pdf.defaulted == label].to_numpy()
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_loan_scores_rank_defaults_and_are_calibrated(spark, data_root):
    scores_df = queries.loan_default_scores(spark, str(data_root / "sf0.1"))
    labelled_pdf = scores_df.where("defaulted IS NOT NULL").toPandas()
    holdout_pdf = labelled_pdf[labelled_pdf.held_out]
    for loans_pdf in (labelled_pdf, holdout_pdf):
        assert area_under_roc(loans_pdf) >= 0.72
        assert loans_pdf.score.mean() == pytest.approx(
            loans_pdf.defaulted.mean(), abs=0.06
        )
    reported_auc = report_metrics(scores_df).area_under_roc
    assert reported_auc == pytest.approx(area_under_roc(holdout_pdf), abs=0.01)


def test_scores_every_loan_without_holdout_leakage(spark, awkward_dir):
    loans_df = Dataset(spark, awkward_dir).table("loans")
    relabelled_df = loans_df.withColumn(
        "status", expr("if(loanid % 5 = 0, 'Defaulted', status)")
    )
    original_scores, relabelled_scores = (
        dict(score_loans(df).select("loanid", "score").collect())
        for df in (loans_df, relabelled_df)
    )
    assert relabelled_scores == pytest.approx(original_scores)
    assert original_scores.keys() == {
        row.loanid for row in loans_df.select("loanid").collect()
    } - {None}
    assert all(0 <= score <= 1 for score in original_scores.values())


def test_scores_loans_without_training_data(spark):
    scores_df = score_loans(
        create_dataframe(spark, LOANS.schema, {"loanid": 5, "status": " DEFAULTED "})
    )
    assert to_multiset(scores_df) == to_multiset([(5, True, True, 0.5)])


def test_category_imputation_meets_holdout_accuracy_threshold(spark, sample_dir):
    imputed_df = queries.merchant_category_fill(spark, sample_dir)
    imputed_pdf = imputed_df.toPandas()
    holdout_pdf = imputed_pdf[
        imputed_pdf.held_out & imputed_pdf.merchantcategory.notna()
    ]
    accuracy = (holdout_pdf.merchantcategory == holdout_pdf.predicted_category).mean()
    assert len(holdout_pdf) >= 1000
    assert accuracy >= 0.8
    assert report_accuracy(imputed_df) == pytest.approx(accuracy)
    assert imputed_pdf.transactionid.is_unique
    assert imputed_pdf.predicted_category.notna().all()


def test_category_imputation_excludes_holdout_rows_from_training(spark, as_if_huge):
    payments = [
        (1, 1, "CORNER CAFE 12", "Dining"),
        (2, 1, "HILL CAFE", "Dining"),
        (3, 1, "HILL FUEL", "Fuel"),
        (4, 1, "station fuel", None),
        (5, 1, "corner cafe", "Travel"),
        (6, 1, None, None),
        (7, 2, "SALARY", None),
    ]
    columns = ("transactionid", "transactiontypeid", "description", "merchantcategory")
    rows = [dict(zip(columns, payment, strict=True)) for payment in payments]
    df = create_dataframe(spark, TRANSACTIONS.schema, *rows)
    predictions = dict(
        impute_categories(df).select("transactionid", "predicted_category").collect()
    )
    assert predictions == {
        1: "Dining",
        2: "Dining",
        3: "Fuel",
        4: "Fuel",
        5: "Dining",
        6: "Dining",
    }
    assert to_multiset(impute_categories(df.where("transactionid = 5"))) == to_multiset(
        [(5, "Travel", True, None)]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_behaviour_clusters_have_low_within_cluster_variance(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    result = queries.customer_behaviour_groups(spark, data_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("group_no"), CHANNEL_SHARES_SQL, data_dir, tmp_path
    )

    customers_pdf = result.to_pandas()
    features = customers_pdf[list(CHANNEL_SHARES)].to_numpy()
    centroids = (
        customers_pdf.groupby("group_no")[list(CHANNEL_SHARES)].mean().to_numpy()
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), customers_pdf.group_no
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("count", [0, 2])
def test_clustering_handles_fewer_customers_than_clusters(spark, count):
    rows = [{"accountid": n, "customerid": n, "channel": "POS"} for n in range(count)]
    tables = (
        create_dataframe(spark, table.schema, *rows)
        for table in (TRANSACTIONS, ACCOUNTS)
    )
    assert to_multiset(cluster_customers(*tables), "group_no") == to_multiset(
        [(0,)] * count
    )


def test_anomaly_scores_are_relative_to_account_baseline(spark):
    def make_payment(account_id, amount, **overrides):
        defaults = {"channel": "POS", "transactiondatetime": "2025-07-01 13:00:00"}
        return {**defaults, "accountid": account_id, "amount": -amount, **overrides}

    baseline_payments = [make_payment(1, 10 + n % 7) for n in range(60)] + [
        make_payment(2, 5000 + n) for n in range(60)
    ]
    anomalies = [
        make_payment(1, 5000, transactionid=1),
        make_payment(1, 12, transactionid=2, channel="ATM"),
        make_payment(1, 12, transactionid=3, transactiondatetime="2025-07-01 03:00:00"),
    ]
    account_holders = [
        {"accountid": n, "customerid": n, "customersegment": f"S{n}"} for n in (1, 2)
    ]
    scored_df = score_transactions(
        create_dataframe(spark, TRANSACTIONS.schema, *baseline_payments, *anomalies),
        create_dataframe(spark, ACCOUNTS.schema, *account_holders),
        create_dataframe(spark, CUSTOMERS.schema, *account_holders),
    )
    top_anomalies_df = (
        scored_df.orderBy(desc("score")).select("transactionid", "main_reason").limit(3)
    )
    assert to_multiset(top_anomalies_df) == to_multiset(
        [(1, "amount"), (2, "channel"), (3, "time")]
    )


def test_confirmed_fraud_scores_higher_than_other_payments(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    confirmed_fraud_pdf = (
        dataset.read("fraud_cases")
        .where("lower(trim(outcome)) = 'confirmed'")
        .toPandas()
    )
    scored_df = queries.unusual_transactions(spark, dataset.folder).where("amount < 0")
    payments_pdf = scored_df.select("transactionid", "score").dropna().toPandas()
    percentiles = payments_pdf.score.rank(pct=True)
    assert (
        percentiles[
            payments_pdf.transactionid.isin(confirmed_fraud_pdf.transactionid)
        ].mean()
        > 0.8
    )


def test_scoring_preserves_all_rows_and_produces_finite_scores(
    spark, awkward_dir, as_if_huge, tmp_path
):
    scored_df = queries.unusual_transactions(spark, awkward_dir)
    is_finite = col("score").between(0, 1e9).alias("scored")
    expected_sql = """SELECT transactionid, accountid, amount,
        if(accountid IS NULL OR amount IS NULL, NULL, true) AS scored FROM bank_transactions"""
    result = scored_df.select(
        "transactionid", "accountid", "amount", is_finite
    ).toArrow()
    assert_matches_sql(result, expected_sql, awkward_dir, tmp_path)


def create_synthetic_bank_data(spark, num_rows, account_id_expr):
    """Generate transactions with nulls in every non-key column, plus 1,000 accounts and customers."""

    def build_choice_expr(salt, *values):
        return f"get(array({', '.join(values)}), pmod(hash(id, '{salt}'), {len(values) + 1}))"

    hours_expr = build_choice_expr("time", *map(str, range(0, 200, 7)))
    transactions_df = spark.range(num_rows).selectExpr(
        "id AS transactionid",
        f"{account_id_expr} AS accountid",
        f"timestampadd(HOUR, {hours_expr}, TIMESTAMP_NTZ '2025-07-01') AS transactiondatetime",
        build_choice_expr(
            "amount", "-(id % 97) - 0.37", "-9.99", "-id * 0.01", "id * 1.01"
        )
        + " AS amount",
        build_choice_expr("currency", "'GBP'", "'gbp '", "'EUR'") + " AS currency",
        build_choice_expr("channel", "'POS'", "'ATM'", "'Automated'") + " AS channel",
        build_choice_expr("payee", "'Baker'", "'Grocer'", "'Garage'")
        + " AS description",
    )
    account_holders_df = spark.range(1000).selectExpr(
        "id AS accountid",
        "id AS customerid",
        build_choice_expr("group", "'A'", "'B'") + " AS customersegment",
    )
    return [
        materialize(df)
        for df in (transactions_df, account_holders_df, account_holders_df)
    ]


def test_scoring_shuffles_few_rows_per_transaction(spark, tmp_path):
    tables = create_synthetic_bank_data(spark, 50_000, "id % 1100")
    low_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    with session_settings(spark, low_broadcast_conf), logged_events(
        spark, tmp_path
    ) as events:
        assert score_transactions(*tables).toArrow().num_rows == 50_000
    assert (
        sum_task_metric(events, "Shuffle Write Metrics", "Shuffle Records Written")
        < 1.5 * 50_000
    )


def test_skewed_account_is_split_across_partitions_without_changing_scores(spark):
    tables = create_synthetic_bank_data(
        spark, 4000, "if(id % 4 > 0, 1, nullif(id % 90, 0) * 20)"
    )
    expected_pdf = score_transactions(*tables).orderBy("transactionid").toPandas()
    with session_settings(spark, {BLOCK_ROWS_SETTING: "128"}):
        assert set(
            to_multiset(
                tables[0].where(has_hot_key(tables[0], ["accountid"])), "accountid"
            )
        ) == {(1,)}
        scored_df = score_transactions(*tables)
        assert get_max_partition_fraction(scored_df) < 0.5
    pd.testing.assert_frame_equal(
        scored_df.orderBy("transactionid").toPandas(), expected_pdf, rtol=1e-9
    )
