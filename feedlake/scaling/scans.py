"""Running aggregates (prefix scans) over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    max_by,
    struct,
    when,
)

from feedlake.scaling.blocks import BLOCK_COLUMN


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    final: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window aggregates partitioned by ``keys`` without sending a large group to one task.

    Each mapping associates an output column name with the expression to aggregate:

    ``previous``
        the last non-null value among the preceding rows of the group
    ``total``
        the sum over all preceding rows of the group, or 0 if there are none
    ``final``
        the last non-null value in the whole group

    ``df`` must have non-null keys and come from :func:`feedlake.scaling.blocks.assign_blocks`.
    For split groups, the same window is applied twice: to the rows within each block, and to
    one summary row per block to compute the values carried over from other blocks.
    """
    previous, total, final = previous or {}, total or {}, final or {}

    def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{
                name: last(name, ignorenulls=True).over(preceding_frame)
                for name in previous
            },
            **{
                name: coalesce(F.sum(name).over(preceding_frame), lit(0))
                for name in total
            },
            **{name: last(name, ignorenulls=True).over(full_frame) for name in final},
        }

    inputs = df.withColumns({**previous, **total, **final})
    if BLOCK_COLUMN not in inputs.columns:
        return inputs.withColumns(
            build_window_exprs(Window.partitionBy(*keys).orderBy(*order_by))
        )

    block_keys = [*keys, BLOCK_COLUMN]
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    summaries = (
        inputs.filter(isnotnull(BLOCK_COLUMN))
        .groupBy(*block_keys)
        .agg(
            *[
                max_by(n, when(isnotnull(n), sort_key)).alias(n)
                for n in (*previous, *final)
            ],
            *[F.sum(name).alias(name) for name in total],
        )
    )
    carry_exprs = build_window_exprs(Window.partitionBy(*keys).orderBy(BLOCK_COLUMN))
    carry_cols = {name: f"carried_{name}" for name in carry_exprs}
    carry_values = summaries.select(
        *block_keys,
        *[carry_exprs[name].alias(carry_cols[name]) for name in carry_exprs],
    )

    block_results = inputs.withColumns(
        build_window_exprs(Window.partitionBy(*block_keys).orderBy(*order_by))
    )
    combined_exprs = {
        **{name: coalesce(name, carry_cols[name]) for name in previous},
        **{name: col(name) + coalesce(carry_cols[name], lit(0)) for name in total},
        **{name: coalesce(carry_cols[name], name) for name in final},
    }
    return (
        block_results.join(carry_values, block_keys, "left")
        .withColumns(combined_exprs)
        .select(inputs.columns)
    )
