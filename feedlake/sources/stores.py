"""Table stores that let jobs read and write tables by name.

Each store assumes a single writer per table at a time.
"""

from __future__ import annotations

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedlake.files import Folder, escape_glob
from feedlake.functions.constants import inline_table
from feedlake.scaling.concurrency import map_concurrently
from feedlake.scaling.sizes import WriteMetrics, estimated_bytes
from feedlake.session import parquet_compression_options
from feedlake.sources.changes import ChangeLog

#: Rewrite a table once its changes reach this fraction of its size.
REWRITE_FRACTION = 0.5

# Matches the "table not found" errors raised by Spark and common connectors.
_NOT_FOUND_PATTERN = (
    r"PATH_NOT_FOUND|TABLE_OR_VIEW_NOT_FOUND|Not found: Table"
    r"|\b(table|relation|object) \S+ (not found|does not exist|doesn't exist)"
)


class PartitionLayoutError(ValueError):
    """Raised when a write's partitioning does not match the existing table."""


class RowCountError(RuntimeError):
    """Raised when a write's row count differs from the expected count."""


class TableStore(ABC):
    """Base class for named tables in a single Spark data source.

    ``naming`` is a template for the physical table name, for example ``"bank_{}"``. ``options``
    are passed to every read and write. When ``expect`` is given, a write validates its row count
    and raises :class:`RowCountError` on a mismatch.
    """

    #: Whether appends support schema evolution (new columns and type widening).
    evolves_schemas = False

    def __init__(
        self,
        spark: SparkSession,
        *,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
        naming: str = "{}",
    ):
        self.spark = spark
        self.format = format
        self.options = dict(options or {})
        self.naming = naming

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the full table using its stored schema."""

    @abstractmethod
    def overwrite(self, rows: DataFrame, name: str, expect: int | None = None) -> None:
        """Replace the table's contents, creating it if needed."""

    @abstractmethod
    def append(self, rows: DataFrame, name: str, expect: int | None = None) -> None:
        """Append rows to the table, creating it if needed."""

    def address(self) -> str:
        """Return the location template, with ``{}`` as the table name placeholder."""
        return self.naming

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables into a dict keyed by name, listing their files concurrently."""
        return dict(
            map_concurrently(self.spark, lambda name: (name, self.read(name)), names)
        )

    def schema(self, name: str) -> StructType | None:
        """Return the table's schema, or None if the table does not exist."""
        return self.read(name).schema if self.exists(name) else None

    def _writer(
        self, rows: DataFrame, mode: str, expect: int | None = None
    ) -> DataFrameWriter:
        """Build a writer for a direct write, validating the row count before the table changes."""
        if expect is not None:
            _validate_row_count(rows.count(), expect)
        return rows.write.format(self.format).options(**self.options).mode(mode)

    def _write_aside(
        self, rows: DataFrame, path: str, expect: int | None = None
    ) -> None:
        """Overwrite a staging directory, collecting the row count during the write."""
        metrics = None if expect is None else WriteMetrics(rows, written=lit(1))
        self._writer(rows if metrics is None else metrics.rows, "overwrite").save(path)
        if metrics is not None:
            _validate_row_count(metrics["written"], expect)


class CatalogStore(TableStore):
    """Tables in a namespace of any catalog configured in the session."""

    def __init__(self, spark: SparkSession, namespace: str, **settings):
        super().__init__(spark, **settings)
        self.namespace = namespace

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._identifier(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._identifier(name))

    def overwrite(self, rows: DataFrame, name: str, expect: int | None = None) -> None:
        self._writer(rows, "overwrite", expect).saveAsTable(self._identifier(name))

    def append(self, rows: DataFrame, name: str, expect: int | None = None) -> None:
        self._writer(rows, "append", expect).saveAsTable(self._identifier(name))

    def address(self) -> str:
        return f"{self.namespace}.{self.naming}"

    def _identifier(self, name: str) -> str:
        return f"{self.namespace}.`{self.naming.format(name)}`"


class ConnectorStore(TableStore):
    """Tables accessed through a warehouse connector that takes the table name as an option.

    ``naming`` gives the fully qualified name, such as ``"warehouse.typed.{}"``. Connectors have no
    standard error for a missing table, so it is detected by matching ``not_found_pattern`` against
    the error message. Any other error, such as a timeout, is re-raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        naming: str,
        table_option: str = "table",
        not_found_pattern: str = _NOT_FOUND_PATTERN,
        **settings,
    ):
        super().__init__(spark, naming=naming, **settings)
        self.table_option = table_option
        self._absent = re.compile(not_found_pattern, re.IGNORECASE)

    def exists(self, name: str) -> bool:
        try:
            return bool(self.read(name).columns)
        except (PySparkException, Py4JJavaError) as error:
            if self._absent.search(str(error)):
                return False
            raise

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.format).load(
            **self.options, **self._address(name)
        )

    def overwrite(self, rows: DataFrame, name: str, expect: int | None = None) -> None:
        self._writer(rows, "overwrite", expect).save(**self._address(name))

    def append(self, rows: DataFrame, name: str, expect: int | None = None) -> None:
        self._writer(rows, "append", expect).save(**self._address(name))

    def _address(self, name: str) -> dict[str, str]:
        return {self.table_option: self.naming.format(name)}


class FolderStore(TableStore):
    """File-based tables, one per ``<root>/<table>`` directory, that any Spark reader can load.

    An overwrite is staged in ``<root>/_idle/<table>``, and the two directories are swapped once it
    completes. After :meth:`amend` replaces rows, only :meth:`read` returns the current table until
    :meth:`compact` merges the changes into the base files. Parquet files are compressed with
    Zstandard unless the options or the session specify a codec.
    """

    def __init__(self, spark: SparkSession, root: str, **settings):
        super().__init__(spark, **settings)
        self.root = Folder(spark, root)
        has_codec = any(
            option.lower().endswith("compression") for option in self.options
        )
        if self.format == "parquet" and not has_codec:
            self.options |= parquet_compression_options(spark)

    def exists(self, name: str) -> bool:
        active_dir = self._live(name)
        return (
            active_dir.is_file()
            or active_dir.exists("_SUCCESS")
            or active_dir.has("[!_.]*")
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the full table. Pass ``schema`` if inference may fail, e.g. with no data files."""
        active_dir = self._live(name)
        change_log = self._changes(active_dir)
        df = change_log.applied_to(self._files(active_dir, schema))
        return df.to(schema) if change_log and schema is not None else df

    def overwrite(self, rows: DataFrame, name: str, expect: int | None = None) -> None:
        self.require_own(name)
        with self._next_copy(name) as staging_dir:
            self._write_aside(rows, staging_dir.path, expect)

    def rewrite(self, rows: DataFrame, name: str, labels: Iterable[str] = ()) -> None:
        """Overwrite a plain or blue/green table, recording ``labels`` as already committed."""
        with self._next_copy(name) as staging_dir:
            self._write_aside(rows, staging_dir.path)
            if labels := list(labels):
                self._changes(staging_dir).commit(labels)

    def append(self, rows: DataFrame, name: str, expect: int | None = None) -> None:
        self.require_layout(name)
        if not self.exists(name):
            self.overwrite(rows, name, expect)
            return
        active_dir = self._live(name)
        writer = self._writer(rows, "append", expect)
        if self._changes(active_dir):
            self.amend(rows, name)
        else:
            writer.save(active_dir.path)

    def amend(
        self,
        rows: DataFrame,
        name: str,
        replacing: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Delete the rows matching ``replacing`` and insert ``rows`` in a single commit.

        Cost scales with the size of the change rather than the table. Matching is null-safe, and
        both DataFrames may be derived from the table. ``label`` is an idempotency key of the form
        ``<writer>-<number>``: repeating a writer's latest label is a no-op.
        """
        self.require_layout(name)
        if not self.exists(name):
            self.rewrite(rows, name, [label] if label else [])
        elif not self.has_label(name, label):
            active_dir = self._live(name)
            change_log = self._changes(active_dir)
            change_log.add(rows, replacing, label)
            change_log.publish()
            if change_log.size() >= REWRITE_FRACTION * estimated_bytes(
                self._files(active_dir, rows.schema)
            ):
                self.compact(name)

    def has_label(self, name: str, label: str | None) -> bool:
        """Return whether ``label`` identifies a writer's latest :meth:`amend`."""
        return label in self._changes(self._live(name)).labels

    def compact(self, name: str) -> None:
        """Merge the change log into the base files without changing what :meth:`read` returns."""
        if change_log := self._changes(self._live(name)):
            self.rewrite(self.read(name), name, change_log.labels)

    def forget_previous(self, name: str) -> None:
        """Truncate the inactive snapshot, which holds the rows from before the last rewrite."""
        self._write_aside(self.read(name).limit(0), self._idle(name).path)

    def overwrite_partition(
        self, rows: DataFrame, name: str, column: str, value: object
    ) -> None:
        """Overwrite the single partition ``column=value`` with ``rows``."""
        self.require_layout(name, column)
        partition_path = self._live(name).child(f"{column}={value}")
        self._writer(rows.drop(column), "overwrite").save(partition_path)

    def overwrite_partitions(
        self,
        rows: DataFrame,
        name: str,
        column: str,
        values: Iterable[object],
        expect: int | None = None,
    ) -> None:
        """Overwrite the partitions listed in ``values`` in one job, leaving the others unchanged.

        ``rows`` may be derived from the table. A listed partition that receives no rows is
        truncated, whereas Spark's dynamic partition overwrite alone would keep its old rows.
        """
        self.require_layout(name, column)
        active_dir = self._live(name)
        metrics = WriteMetrics(rows, written=lit(1))
        old_files = {
            value: active_dir.glob(f"{column}={value}/[!_.]*")[:1] for value in values
        }
        writer = self._writer(metrics.rows, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(column).save(active_dir.path)
        if expect is not None:
            _validate_row_count(metrics["written"], expect)
        for value, files in old_files.items():
            if any(map(active_dir.exists, files)):
                empty_df = inline_table(self.spark, [], rows.schema)
                self.overwrite_partition(empty_df, name, column, value)

    def require_own(self, name: str) -> None:
        """Check that this store type can merge into the table. The default accepts any table."""

    def require_layout(self, name: str, partition_column: str | None = None) -> None:
        """Raise if the partitioning differs, as Spark would read only part of a mixed layout."""
        active_dir = self._live(name)
        partition_columns = {
            dir_name.partition("=")[0] for dir_name in active_dir.glob("*=*")
        }
        if not partition_columns and (
            active_dir.is_file() or active_dir.has("[!_.]*.*")
        ):
            partition_columns = {None}
        if partition_columns - {partition_column}:
            layout = " and ".join(column or "nothing" for column in partition_columns)
            raise PartitionLayoutError(
                f"{active_dir.path} is partitioned by {layout}, not by {partition_column or 'nothing'}"
            )

    def address(self) -> str:
        return f"{self.root.uri()}/{self.naming}"

    def state(self, name: str) -> str:
        """Return a fingerprint that changes with every write to the table."""
        if not self.exists(name):
            return "absent"
        active_dir = self._live(name)
        files = self._files(active_dir, "unread string")._jdf.inputFiles()
        # Fetching a single string takes one Py4J call; iterating the array takes one per file.
        file_listing = self.spark._jvm.scala.runtime.ScalaRunTime.stringOf(files)
        paths = sorted(re.findall(r"[^(), ]+", file_listing))
        return hashlib.sha256(
            f"{paths} {self._changes(active_dir).commits}".encode()
        ).hexdigest()

    def set_flag(self, name: str, flag: str) -> None:
        """Set a metadata flag on the table. It persists until the table is rewritten."""
        if not self.has_flag(name, flag):
            self._live(name).create(f"_flags/{flag}")

    def has_flag(self, name: str, flag: str) -> bool:
        return self._live(name).exists(f"_flags/{flag}")

    def _changes(self, folder: Folder) -> ChangeLog:
        return ChangeLog(folder, {"format": self.format, **self.options})

    def _files(self, folder: Folder, schema: StructType | str | None) -> DataFrame:
        reader = self.spark.read.format(self.format).options(**self.options)
        return reader.load(escape_glob(folder.path), schema=schema)

    @contextmanager
    def _next_copy(self, name: str) -> Iterator[Folder]:
        """Yield a staging directory and promote it to the active table if the block succeeds."""
        if self._has_two_colours(name):
            version, _ = _get_latest_snapshot(self._home(name))
            yield (staging_dir := self._idle(name))
            staging_dir.create(f"_version_{version + 1}")
            return
        table_path = self.naming.format(name)
        staging_path = f"_idle/{table_path}"
        backup_path = f"_idle/{table_path}.leaving"
        if self.root.exists(backup_path) and self.root.exists(table_path):
            self.root.rename(backup_path, staging_path)
        yield self._idle(name)
        if self.root.exists(table_path):
            self.root.rename(table_path, backup_path)
        self.root.rename(staging_path, table_path)
        if self.root.exists(backup_path):
            self.root.rename(backup_path, staging_path)

    def _home(self, name: str) -> Folder:
        return Folder(self.spark, self.root.child(self.naming.format(name)))

    def _has_two_colours(self, name: str) -> bool:
        return _get_latest_snapshot(self._home(name))[1] is not None

    def _idle(self, name: str) -> Folder:
        if self._has_two_colours(name):
            _, active_snapshot = _get_latest_snapshot(table_dir := self._home(name))
            return Folder(
                self.spark,
                table_dir.child("green" if active_snapshot == "blue" else "blue"),
            )
        return Folder(self.spark, self.root.child(f"_idle/{self.naming.format(name)}"))

    def _live(self, name: str) -> Folder:
        """Return the table's active data directory, including for :class:`SwapStore` tables."""
        table_dir = self._home(name)
        backup_path = f"_idle/{self.naming.format(name)}.leaving"
        if not table_dir.exists() and self.root.exists(backup_path):
            table_dir = Folder(self.spark, self.root.child(backup_path))
        _, snapshot = _get_latest_snapshot(table_dir)
        return Folder(self.spark, table_dir.child(snapshot)) if snapshot else table_dir


class SwapStore(FolderStore):
    """File-based tables rewritten without renaming directories or disrupting concurrent readers.

    Each table has a blue and a green snapshot. An overwrite goes to the inactive one, and a version
    marker activates it only once the write completes. If the job fails before then, the previous
    snapshot remains readable.
    """

    def exists(self, name: str) -> bool:
        table_dir = self._home(name)
        return _get_latest_snapshot(table_dir)[1] is not None or _is_unversioned(
            table_dir
        )

    def require_own(self, name: str) -> None:
        if _is_unversioned(table_dir := self._home(name)):
            raise ValueError(
                f"{table_dir.path} is a plain table; copy it into a SwapStore first"
            )

    def _has_two_colours(self, name: str) -> bool:
        return not _is_unversioned(self._home(name))


def _validate_row_count(count: int, expect: int) -> None:
    if count != expect:
        raise RowCountError(f"Got {count} rows to write where {expect} were expected")


def _get_latest_snapshot(table_dir: Folder) -> tuple[int, str | None]:
    markers = (
        marker.split("/_version_")
        for marker in table_dir.glob("{blue,green}/_version_*")
    )
    return max(
        ((int(version), snapshot) for snapshot, version in markers), default=(0, None)
    )


def _is_unversioned(table_dir: Folder) -> bool:
    return table_dir.is_file() or table_dir.has("{part-*,*=*}")


def seed_tables(source: TableStore, target: TableStore, names: Iterable[str]) -> None:
    """Copy the named tables from source to target, skipping any that already exist there."""
    missing = [name for name in names if not target.exists(name)]
    map_concurrently(
        target.spark, lambda name: target.overwrite(source.read(name), name), missing
    )


def as_store(
    spark: SparkSession,
    location: TableStore | str,
    store_cls: type[TableStore] = FolderStore,
) -> TableStore:
    """Return ``location`` if it is a store; otherwise create a Parquet store at that path."""
    return location if isinstance(location, TableStore) else store_cls(spark, location)
