"""Split large ordered groups into blocks that each fit in a single task.

One file can hold a third of a feed and one account a third of a ledger. A window partitioned by
such a key would send all those rows to one task. Partitioning by key *and block* avoids this
skew, and :func:`feedlake.scaling.scans.scan` propagates running values across blocks.

Boundaries are sampled from the data rather than taken from fixed date or numeric ranges, so they
adapt to any distribution, and groups of normal size are not split.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from feedlake.functions.text import quoted
from feedlake.scaling.scratch import ScratchDir
from feedlake.scaling.sizes import block_rows, fits_one_task

BLOCK_COLUMN = "block"

_SAMPLES_PER_BLOCK = 16
_MAX_BOUNDARIES = 32_768
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class BlockBoundaries:
    """JSON-encoded block boundaries for large groups. See :func:`find_block_boundaries`."""

    keys: Sequence[str]
    order: Sequence[str]
    places: str
    place_type: StructType

    def is_long(self) -> Column:
        """Return a predicate for rows whose group is split into blocks."""
        group_hashes = sorted(
            {f"{boundary['group']}L" for boundary in json.loads(self.places)}
        )
        return expr(
            f"xxhash64({', '.join(map(quoted, self.keys))}) IN ({', '.join(group_hashes)})"
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column: null for unsplit groups, else increasing from 0 in sort order."""
        boundaries = sort_array(
            from_json(lit(self.places), ArrayType(self.place_type), _JSON_OPTIONS)
        )
        sort_key = col("block_place")

        def search_step(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        def to_block_id(index: Column) -> Column:
            return when(
                get(boundaries, index - 1)["group"] == sort_key["group"], index
            ).otherwise(0)

        step_sizes = [
            1 << bit
            for bit in reversed(range(len(json.loads(self.places)).bit_length()))
        ]
        block_id = aggregate(lit(step_sizes), lit(0), search_step, to_block_id)
        sort_key_expr = struct(xxhash64(*self.keys).alias("group"), *self.order)
        # Explode a single-element array so predicate pushdown cannot duplicate the binary search.
        return (
            df.withColumn("block_place", when(self.is_long(), sort_key_expr))
            .withColumn(
                BLOCK_COLUMN, explode(array(when(sort_key.isNotNull(), block_id)))
            )
            .drop("block_place")
        )


def assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a ``block`` column if any group needs splitting; otherwise return ``df`` unchanged.

    If ``df`` is expensive to compute, pass its upstream DataFrame as ``like`` to sample instead.
    """
    boundaries = find_block_boundaries(df if like is None else like, keys, order_by)
    return df if boundaries is None else boundaries.apply(df)


def find_block_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> BlockBoundaries | None:
    """Compute block boundaries from a sample, or return None if no group needs splitting.

    The boundaries are embedded in the query plan, so blocks grow beyond
    :func:`~feedlake.scaling.sizes.block_rows` if needed to cap the list at about 32,000 entries.
    """
    if fits_one_task(df):
        return None
    target_rows = block_rows(df.sparkSession)
    samples_per_block = max(2, min(_SAMPLES_PER_BLOCK, target_rows))
    raw_sample = df.filter(
        xxhash64(*keys, *order_by) % max(1, target_rows // samples_per_block) == 0
    )

    with ScratchDir(df.sparkSession, "cuts") as scratch:
        sample = scratch.keep(
            raw_sample.select(xxhash64(*keys).alias("group"), *order_by).distinct()
        )
        large_groups = (
            sample.groupBy("group").count().filter(col("count") >= samples_per_block)
        )
        large_group_sample_count = large_groups.agg(F.sum("count")).first()[0]
        if not large_group_sample_count:
            return None
        downsample_factor = math.ceil(
            large_group_sample_count / (samples_per_block * _MAX_BOUNDARIES)
        )
        downsampled = sample.filter(xxhash64(*sample.columns) % downsample_factor == 0)
        row_number = F.row_number().over(Window.partitionBy("group").orderBy(*order_by))
        boundaries = downsampled.select(
            when(row_number % samples_per_block == 0, struct("*")).alias("cut")
        )
        boundaries_json = boundaries.agg(
            to_json(collect_list("cut"), _JSON_OPTIONS)
        ).first()[0]
    return (
        BlockBoundaries(keys, order_by, boundaries_json, sample.schema)
        if json.loads(boundaries_json)
        else None
    )
