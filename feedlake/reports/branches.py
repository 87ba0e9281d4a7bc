"""Branch reports: cash flow, top customers and employee hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, isnull, row_number, when

from feedlake.functions.money import (
    cash_flow_rollup_aggregates,
    cash_flow_aggregates,
    total,
)
from feedlake.functions.times import month_of
from feedlake.operators.details import with_silver_weights
from feedlake.operators.ledger import drop_null_rows
from feedlake.scaling.graphs import resolve_chains
from feedlake.scaling.joins import skew_join


def flow_rollup(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Roll up inflows and outflows by month and currency at branch, region and bank ``grain``."""
    group_cols = ["month_start", "currency"]
    per_account = (
        drop_null_rows(transactions, "transactiondatetime")
        .withColumn("month_start", month_of("transactiondatetime"))
        .groupBy("accountid", *group_cols)
        .agg(*cash_flow_aggregates())
    )
    account_branch_counts = accounts.groupBy("accountid", "branchid").count()
    per_branch = (
        skew_join(account_branch_counts, per_account, "accountid", keys_like=accounts)
        .groupBy(*group_cols, "branchid")
        .agg(*cash_flow_rollup_aggregates(col("count")))
    )
    regions = branches.groupBy("branchid").agg(F.max("region").alias("region"))
    grouping_sets = [
        [*group_cols, "region", "branchid"],
        [*group_cols, "region"],
        group_cols,
    ]
    grain = (
        when(grouping("region") == 1, "bank")
        .when(grouping("branchid") == 1, "region")
        .otherwise("branch")
    )
    return (
        per_branch.join(regions, "branchid", "left")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(grain.alias("grain"), *cash_flow_rollup_aggregates())
        .select(
            "grain", *grouping_sets[0], "transaction_count", "money_in", "money_out"
        )
    )


def top_customers(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers by turnover per branch and currency, breaking ties by lowest ID.

    Spark applies the limit on ``place`` within each task before the final ranking, so even a large
    branch shuffles only a few rows per task.
    """
    per_account = (
        drop_null_rows(transactions, "amount")
        .groupBy("accountid", "currency")
        .agg(F.sum(F.abs("amount")).alias("turnover"), count("*").alias("transactions"))
    )
    per_customer = (
        with_silver_weights(per_account, accounts, customers, ["branchid"])
        .groupBy("branchid", "currency", "customerid")
        .agg(
            total(col("turnover") * col("weight")).alias("turnover"),
            F.sum(col("transactions") * col("weight")).alias("transaction_count"),
        )
    )
    window = Window.partitionBy("branchid", "currency").orderBy(
        desc("turnover"), "customerid"
    )
    return (
        per_customer.withColumn("place", row_number().over(window))
        .filter(col("place") <= top_n)
        .select(
            "branchid",
            "currency",
            "place",
            "customerid",
            "turnover",
            "transaction_count",
        )
    )


def employee_hierarchy(employees: DataFrame) -> DataFrame:
    """Resolve each employee's top-level manager, hierarchy depth and total team size.

    ``outcome`` is ``rooted`` if the reporting chain ends at an employee with no manager, ``broken``
    if it ends at an unknown manager ID, and ``cycle`` if it runs into a cycle.
    """
    staff = (
        drop_null_rows(employees, "employeeid")
        .groupBy("employeeid")
        .agg(F.max("managerid").alias("managerid"))
    )
    manager_lookup = staff.selectExpr("employeeid AS managerid", "employeeid AS parent")
    edges = skew_join(staff, manager_lookup, "managerid", "left", keys_like=employees)
    chains = resolve_chains(edges.selectExpr("employeeid AS node", "parent"))

    root_lookup = staff.toDF("top", "top_manager")
    outcome = (
        when(isnull("top"), "cycle")
        .when(isnull("top_manager"), "rooted")
        .otherwise("broken")
    )
    resolved = skew_join(chains, root_lookup, "top", "left").select(
        col("node").alias("employeeid"),
        outcome.alias("outcome"),
        col("top").alias("top_id"),
        col("depth").cast("int"),
        col("descendants").alias("team_size"),
    )
    return staff.join(resolved, "employeeid")
