"""A merge-on-read change log that avoids rewriting a table's base files for small changes.

A batch contains new rows and, optionally, keys whose earlier rows it supersedes. It becomes visible
only once a commit marker references it, so an interrupted write leaves the table unchanged.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from feedlake.files import Folder, escape_glob
from feedlake.scaling.joins import skew_join
from feedlake.scaling.sizes import estimated_bytes

_CHANGES_DIR = "_changes"
# Compact this many same-level batches into one at the next level to keep read plans small.
_BATCHES_PER_LEVEL = 8


class _Batch(NamedTuple):
    name: str
    level: int
    #: Schemas of the batch's ``rows`` and, if it supersedes earlier rows, its ``keys``.
    schemas: dict[str, dict]


class ChangeLog:
    """A snapshot of a table's committed changes, taken when this object is created.

    ``storage_options`` holds the ``format`` and options used to write the table's files.
    """

    def __init__(self, table: Folder, storage_options: Mapping[str, str]):
        self._table = table
        self._storage = storage_options
        self._folder = Folder(table.spark, table.child(_CHANGES_DIR))
        self.commits, step = 0, 1
        while step:
            if self._folder.exists(f"commit-{self.commits + step}"):
                self.commits, step = self.commits + step, 2 * step
            else:
                step //= 2
        state = (
            json.loads(self._folder.read_text(f"commit-{self.commits}"))
            if self.commits
            else {}
        )
        self._batches = [_Batch(*batch) for batch in state.get("batches", ())]
        #: The latest label per writer. The text before a label's last hyphen is the writer name.
        self.labels: list[str] = state.get("labels", [])

    def __bool__(self) -> bool:
        return bool(self._batches)

    def applied_to(self, base_df: DataFrame) -> DataFrame:
        """Apply the committed changes to the rows read from the table's base files."""
        return self._resolve([base_df], self._batches) if self else base_df

    def size(self) -> int:
        """Return the estimated total size of all batches in bytes."""
        dfs = (
            self._read(batch, part) for batch in self._batches for part in batch.schemas
        )
        return sum(map(estimated_bytes, dfs))

    def add(
        self, rows_df: DataFrame, keys_df: DataFrame | None, label: str | None
    ) -> None:
        """Write and commit one batch. All batches with keys must use the same key columns."""
        existing_keys_df = self._keys(self._batches)
        if (
            keys_df is not None
            and existing_keys_df is not None
            and existing_keys_df.columns[:-1] != keys_df.columns
        ):
            raise ValueError(
                f"The table's changes are keyed by {existing_keys_df.columns[:-1]}"
            )
        batches = [*self._batches, self._write(rows_df, keys_df, level=0)]
        while len(batches) >= _BATCHES_PER_LEVEL:
            tail = batches[-_BATCHES_PER_LEVEL:]
            if tail[0].level != tail[-1].level:
                break
            tail_keys_df = self._keys(tail)
            keys_df = (
                None
                if tail_keys_df is None
                else tail_keys_df.drop("batch_no").distinct()
            )
            compacted = self._write(
                self._resolve([], tail).hint("rebalance"), keys_df, tail[0].level + 1
            )
            batches[-_BATCHES_PER_LEVEL:] = [compacted]
        self.commit([*self.labels, label] if label else self.labels, batches)

    def publish(self) -> None:
        """Move the batch files into the table directory if all batches are append-only."""
        if self and not any("keys" in batch.schemas for batch in self._batches):
            for batch in self._batches:
                for file in self._table.glob(
                    f"{_CHANGES_DIR}/{batch.name}/rows/[!_.]*"
                ):
                    self._table.rename(file, file.rpartition("/")[2])
            self.commit(self.labels)

    def commit(self, labels: Sequence[str], batches: Sequence[_Batch] = ()) -> None:
        """Write the next commit marker, recording all active batches and labels."""
        labels = list({label.rpartition("-")[0]: label for label in labels}.values())
        state = json.dumps({"batches": batches, "labels": labels})
        self._folder.create(f"commit-{self.commits + 1}", state)
        self.commits, self._batches, self.labels = (
            self.commits + 1,
            list(batches),
            labels,
        )

    def _resolve(
        self, base_dfs: list[DataFrame], batches: Sequence[_Batch]
    ) -> DataFrame:
        dfs = [*base_dfs, *(self._read(batch, "rows") for batch in batches)]
        rows_df = _union_with_sequence(dict(enumerate(dfs, -len(base_dfs))))
        keys_df = self._keys(batches)
        if keys_df is not None:
            join_key = struct(*keys_df.columns[:-1]).alias("batch_key")
            latest_df = keys_df.groupBy(join_key).agg(
                F.max("batch_no").alias("replaced_in")
            )
            is_superseded = col("batch_no") < col("replaced_in")
            keyed_df = rows_df.select("*", join_key)
            rows_df = skew_join(
                keyed_df, latest_df, "batch_key", "left_anti", condition=is_superseded
            )
        return rows_df.drop("batch_no", "batch_key")

    def _keys(self, batches: Sequence[_Batch]) -> DataFrame | None:
        key_dfs = {
            i: self._read(b, "keys")
            for i, b in enumerate(batches)
            if "keys" in b.schemas
        }
        return _union_with_sequence(key_dfs) if key_dfs else None

    def _write(
        self, rows_df: DataFrame, keys_df: DataFrame | None, level: int
    ) -> _Batch:
        batch = _Batch(uuid.uuid4().hex, level, {})
        for part, df in (("rows", rows_df), ("keys", keys_df)):
            if df is not None:
                df.write.save(
                    self._folder.child(f"{batch.name}/{part}"), **self._storage
                )
                batch.schemas[part] = df.schema.jsonValue()
        return batch

    def _read(self, batch: _Batch, part: str) -> DataFrame:
        reader = self._folder.spark.read.schema(
            StructType.fromJson(batch.schemas[part])
        )
        return reader.load(
            escape_glob(self._folder.child(f"{batch.name}/{part}")), **self._storage
        )


def _union_with_sequence(dfs: dict[int, DataFrame]) -> DataFrame:
    numbered_dfs = (
        df.withColumn("batch_no", lit(batch_no)) for batch_no, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered_dfs
    )
