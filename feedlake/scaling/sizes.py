"""Size estimates and metrics that need no extra data scan, and heuristics based on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BLOCK_ROWS_SETTING = "spark.feedlake.blockRows"

_DEFAULT_BLOCK_ROWS = 65_536
_BYTES_PER_ROW = 128
# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20
# Below this input size, the overhead of an extra task outweighs the benefit.
_MIN_TASK_BYTES = 400_000


def block_rows(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a group or treating a join key as hot."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a table, an upper bound for a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame, multiplier: int = 1) -> bool:
    """Whether the rows are within ``allowance`` times ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= multiplier * sql_conf.autoBroadcastJoinThreshold()


def fits_one_task(rows: DataFrame) -> bool:
    """Check whether ``rows`` is small enough for a single task, making skew irrelevant."""
    return estimated_bytes(rows) <= _BYTES_PER_ROW * block_rows(rows.sparkSession)


def idle_cores(df: DataFrame) -> int:
    """Return the target task count for expensive work if ``df`` has too few splits, else 0."""
    size_bytes = estimated_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return num_tasks if num_tasks > 2 * (1 + size_bytes // _MIN_SPLIT_BYTES) else 0


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across :func:`idle_cores`; return a larger one unchanged."""
    num_tasks = idle_cores(df)
    return df.repartition(num_tasks, df.columns[0]) if num_tasks else df


class WriteMetrics:
    """Sum metrics observed during a write. Write :attr:`rows`, then look up each metric by name.

    A boolean expression counts the rows where it is true.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        self._observation = Observation()
        sums = [
            F.sum(expr.cast("decimal(20,0)")).alias(name)
            for name, expr in metrics.items()
        ]
        self.rows = rows.observe(self._observation, *sums)

    def __getitem__(self, name: str) -> int:
        return int(self._observation.get.get(name) or 0)
