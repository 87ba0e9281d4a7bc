"""Deterministic train/holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def held_out(id_col: str, modulus: int = 5) -> Column:
    """Flag holdout rows. The flag depends only on the id, so it is stable across runs."""
    return (col(id_col) % modulus == 0).alias("held_out")
