"""Catalog tables of a migration: a source database, its backup database, and staged swaps.

Parquet catalog tables accept neither row-level updates nor overwriting a table
from itself, so every rewrite goes to a staging table first and is then swapped in
by two renames.  A rerun finishes a swap that a failure left half done.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from runlens.session import checkpoint_root, ensure_utc
from runlens.sources.tables import read_table

STAGING = "__staging_"
RETIRED = "__retired_"


class Warehouse:
    """Tables of one source database and its ``<db>_backup`` database.

    A rewrite never deletes data: the table it replaces is renamed aside to
    ``<name>__retired_<run>_<n>`` and kept until an operator drops it after checking
    the new version (``retired_tables`` lists them).
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.db = database
        self.backup_db = f"{database}_backup"
        # sortable run tag, so the newest staged version of a table sorts last
        self.run = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S") + uuid.uuid4().hex[:4]
        self._n = 0
        for db in (self.db, self.backup_db):
            where = f" LOCATION '{os.path.join(location, db)}'" if location else ""
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "mig") -> "Warehouse":
        """A new, empty warehouse under the session's shared scratch root."""
        name = f"{prefix}_{uuid.uuid4().hex[:10]}"
        return cls(spark, name, os.path.join(checkpoint_root(spark), "warehouse"))

    def qualified(self, name: str, backup: bool = False) -> str:
        return f"{self.backup_db if backup else self.db}.{name}"

    def _names(self, backup: bool) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.backup_db if backup else self.db)]

    def exists(self, name: str, backup: bool = False) -> bool:
        self.recover(name, backup)
        return self.spark.catalog.tableExists(self.qualified(name, backup))

    def table(self, name: str, backup: bool = False) -> DataFrame:
        self.recover(name, backup)
        return self.spark.table(self.qualified(name, backup))

    def recover(self, name: str, backup: bool = False) -> None:
        """Finish a swap that stopped between its two renames: bring the newest staged version in."""
        if self.spark.catalog.tableExists(self.qualified(name, backup)):
            return
        staged = sorted(t for t in self._names(backup) if t.startswith(name + STAGING))
        if staged:
            self.spark.sql(f"ALTER TABLE {self.qualified(staged[-1], backup)} RENAME TO {self.qualified(name, backup)}")

    def create(self, name: str, df: DataFrame, backup: bool = False) -> bool:
        """Write the table only if it does not exist; True when it was written."""
        if self.exists(name, backup):
            return False
        df.write.mode("errorifexists").saveAsTable(self.qualified(name, backup))
        return True

    def append(self, name: str, df: DataFrame, backup: bool = False) -> None:
        df.write.mode("append").saveAsTable(self.qualified(name, backup))

    def replace(self, name: str, df: DataFrame, backup: bool = False) -> None:
        """Write ``df`` in full to a new staging table, then swap it in for ``name``."""
        self.recover(name, backup)
        self._n += 1
        tag = f"{self.run}_{self._n:04d}"
        staged = self.qualified(name + STAGING + tag, backup)
        df.write.mode("errorifexists").saveAsTable(staged)
        target = self.qualified(name, backup)
        if self.spark.catalog.tableExists(target):
            self.spark.sql(f"ALTER TABLE {target} RENAME TO {self.qualified(name + RETIRED + tag, backup)}")
        self.spark.sql(f"ALTER TABLE {staged} RENAME TO {target}")

    def load(self, folder: str, name: str, as_name: str | None = None, backup: bool = False) -> None:
        """Copy an input table from a Parquet folder into the warehouse unchanged."""
        self.create(as_name or name, read_table(self.spark, folder, name), backup)

    def table_names(self) -> list[str]:
        return [t for t in self._names(False) if STAGING not in t and RETIRED not in t]

    def retired_tables(self, backup: bool = False) -> list[str]:
        """Earlier versions kept aside by rewrites, oldest first."""
        return sorted(t for t in self._names(backup) if RETIRED in t)
