"""Tests that compare approximate aggregates, samples and previews with exact results."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from feedlake.audits import queries as audits
from feedlake.audits.profile import preview_table, stratified_sample
from feedlake.reports import queries as reports
from feedlake.sources.dataset import Dataset
from tests.compare import connect_duckdb
from tests.helpers import to_multiset

PAYEE_SQL = """translate(trim(description, ' '),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""


@pytest.fixture(params=["large sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_active_customers_are_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT if(grouping(channel) = 1, 'month', 'channel'),
               date_trunc('month', transactiondatetime)::DATE AS month, channel,
               count(DISTINCT customerid)
        FROM bank_transactions JOIN bank_accounts USING (accountid)
        WHERE transactiondatetime IS NOT NULL AND customerid IS NOT NULL
        GROUP BY month, ROLLUP (channel)""")
    expected = {row[:3]: row[3] for row in exact_counts.fetchall()}
    actual = {
        row[:3]: row[3]
        for row in reports.approx_active_customers(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, data_dir, tmp_path
):
    result = reports.approx_amount_quantiles(spark, data_dir).toArrow()
    connection = connect_duckdb(data_dir, result, tmp_path)
    for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        groups = connection.sql(f"""
            SELECT any_value(value_count), count(*),
                   count(*) FILTER (abs(amount) < {name}), count(*) FILTER (abs(amount) <= {name})
            FROM bank_transactions t LEFT JOIN actual a
                ON a.channel IS NOT DISTINCT FROM t.channel
               AND a.currency IS NOT DISTINCT FROM t.currency
            WHERE amount IS NOT NULL GROUP BY t.channel, t.currency""").fetchall()
        assert len(groups) == result.num_rows
        for reported_count, exact_count, count_below, count_at_or_below in groups:
            assert reported_count == exact_count
            assert count_below < count_at_or_below
            assert count_below <= (quantile + 0.002) * exact_count
            assert count_at_or_below >= (quantile - 0.002) * exact_count


def test_approx_frequent_payees_includes_all_frequent_and_excludes_rare(
    spark, data_dir
):
    payee_counts = connect_duckdb(data_dir).sql(f"""
        SELECT {PAYEE_SQL} AS payee, count(*) FROM bank_transactions
        WHERE amount < 0 AND payee <> '' GROUP BY ALL""")
    exact_counts = Counter(dict(payee_counts.fetchall()))
    tolerance = 0.0005 * exact_counts.total()
    approx_counts = dict(reports.approx_frequent_payees(spark, data_dir).collect())
    assert approx_counts.keys() >= {
        payee for payee, count in exact_counts.items() if count >= 2 * tolerance
    }
    assert all(exact_counts[payee] >= tolerance for payee in approx_counts)
    assert approx_counts == pytest.approx(
        {payee: exact_counts[payee] for payee in approx_counts}, abs=tolerance
    )


def test_audit_sample_is_unbiased_one_percent_per_channel(spark, data_dir, tmp_path):
    connection = connect_duckdb(
        data_dir, audits.audit_sample(spark, data_dir).toArrow(), tmp_path
    )
    connection.execute(
        "CREATE VIEW everything AS SELECT DISTINCT * FROM bank_transactions"
    )
    assert not connection.sql("FROM actual EXCEPT ALL FROM everything").fetchall()
    stats_sql = """SELECT channel, count(*), avg(if(transactiondatetime < '2025-10-01', 1, 0)),
                        avg(if(amount < -20, 1, 0)) FROM {} GROUP BY ALL ORDER BY ALL"""
    sample_stats, population_stats = (
        connection.sql(stats_sql.format(t)).fetchall() for t in ("actual", "everything")
    )
    for (_, sample_size, *sample_shares), (
        _,
        population_size,
        *population_shares,
    ) in zip(sample_stats, population_stats, strict=True):
        assert sample_size == math.ceil(population_size / 100)
        assert sample_shares == pytest.approx(
            population_shares, abs=2.5 / math.sqrt(sample_size)
        )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, awkward_dir):
    df = Dataset(spark, awkward_dir).table("transactions")
    baseline = to_multiset(
        stratified_sample(df, "channel", one_in=10), "transactionid", "amount"
    )
    reordered_df = df.union(df).repartition(7).sortWithinPartitions(desc("amount"))
    for seed in (0, 1):
        sample_df = stratified_sample(reordered_df, "channel", one_in=10, seed=seed)
        assert (to_multiset(sample_df, "transactionid", "amount") == baseline) == (
            seed == 0
        )


def test_preview_returns_complete_source_rows(spark, data_dir, tmp_path):
    preview = audits.table_preview(spark, data_dir).toArrow()
    assert preview.num_rows == 5
    connection = connect_duckdb(data_dir, preview, tmp_path)
    assert not connection.sql(
        "FROM actual EXCEPT ALL FROM bank_transactions"
    ).fetchall()


def test_preview_supports_order_by(spark):
    assert to_multiset(
        preview_table(spark.range(9, 0, -1), n=2, order_by="id")
    ) == to_multiset([(1,), (2,)])
