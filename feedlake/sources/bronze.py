"""Append-only bronze tables with schema evolution."""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, to_char
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from feedlake.files import Folder, escape_glob
from feedlake.functions.text import quoted
from feedlake.sources.stores import TableStore

_SCHEMA_FILE = "_schema.json"


class BronzeStore(TableStore):
    """File-based tables laid out as ``<root>/<table>/schema-<n>/<load>/``.

    An append that adds a column or widens a type creates the next ``schema-<n>`` directory.
    Existing files are never rewritten: :meth:`read` casts them to the latest schema. Each append
    writes to its own directory, so retrying with the same ``load_id`` is idempotent.
    """

    evolves_schemas = True

    def __init__(self, spark: SparkSession, root: str, **settings):
        super().__init__(spark, **settings)
        self.root = Folder(spark, root)

    def tables(self) -> list[str]:
        """Return the names of all tables in the store."""
        prefix, suffix = self.naming.split("{}")
        schema_files = self.root.glob(
            f"{self.naming.format('*')}/schema-1/{_SCHEMA_FILE}"
        )
        return [
            path.split("/")[0].removeprefix(prefix).removesuffix(suffix)
            for path in schema_files
        ]

    def exists(self, name: str) -> bool:
        return self.root.exists(self._schema_file(name, 1))

    def read(self, name: str) -> DataFrame:
        schemas = self._schemas(name)
        if not schemas:
            raise FileNotFoundError(f"There is no table {name!r} in {self.root.path}")
        dfs = []
        for version, schema in enumerate(schemas, start=1):
            reader = (
                self.spark.read.format(self.format)
                .options(**self.options)
                .schema(schema)
            )
            path = escape_glob(self.root.child(self._generation(name, version)))
            df = reader.load(path, recursiveFileLookup=True)
            if version < len(schemas):
                df = df.select([_widen_column(schema, field) for field in schemas[-1]])
            dfs.append(df)
        return reduce(DataFrame.union, reversed(dfs))

    def schema(self, name: str) -> StructType | None:
        """Return the latest schema without listing data files, or None if the table is missing."""
        return next(reversed(self._schemas(name)), None)

    def overwrite(self, rows: DataFrame, name: str, expect: int | None = None) -> None:
        raise TypeError("Bronze tables are append-only")

    def append(
        self,
        rows: DataFrame,
        name: str,
        expect: int | None = None,
        load_id: str | None = None,
    ) -> None:
        """Append rows, which must include every existing column with the same or a wider type."""
        load_dir = f"load-{load_id or uuid.uuid4().hex}"
        schemas = self._schemas(name)
        version_dirs = [
            self._generation(name, index + 1) for index in range(len(schemas))
        ]
        if any(
            self.root.exists(f"{version_dir}/{load_dir}")
            for version_dir in version_dirs
        ):
            return
        schema = rows.schema.toNullable()
        if schemas[-1:] != [schema]:
            schemas.append(schema)
            self.root.create(self._schema_file(name, len(schemas)), schema.json())
        version_dir = self._generation(name, len(schemas))
        self._write_aside(rows, self.root.child(f"{version_dir}/.{load_dir}"), expect)
        self.root.rename(f"{version_dir}/.{load_dir}", f"{version_dir}/{load_dir}")

    def _generation(self, name: str, version: int) -> str:
        return f"{self.naming.format(name)}/schema-{version}"

    def _schema_file(self, name: str, version: int) -> str:
        return f"{self._generation(name, version)}/{_SCHEMA_FILE}"

    def _schemas(self, name: str) -> list[StructType]:
        schemas: list[StructType] = []
        while self.root.exists(
            schema_file := self._schema_file(name, len(schemas) + 1)
        ):
            schemas.append(
                StructType.fromJson(json.loads(self.root.read_text(schema_file)))
            )
        return schemas


def _widen_column(old_schema: StructType, field: StructField) -> Column:
    if field.name not in old_schema.names:
        return lit(None).cast(field.dataType).alias(field.name)
    value = col(quoted(field.name)).cast(field.dataType)
    if (
        isinstance(old_schema[field.name].dataType, DecimalType)
        and field.dataType == StringType()
    ):
        # Avoid scientific notation and strip the trailing zeros added by the stored scale.
        formatted = to_char(quoted(field.name), lit(f"MI{'9' * 28}0.{'0' * 9}"))
        value = regexp_replace(formatted, r" |\.?0*\z", "")
    return value.alias(field.name)
