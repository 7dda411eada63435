"""Several maintained tables that become current together.

A run that brings several tables up to date writes a snapshot of each, and
then one file of ledger rows: a row per table naming its snapshot, and the
rows that record the run.  Readers follow the newest row of each table, so
they see all new tables or none, wherever a run stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idweave.sources.store import LEDGER_SCHEMA, TableStore


class TableGroup(TableStore):
    """A folder of snapshots of named tables and the one ledger they share."""

    def _snapshot_of(self, name: str) -> str | None:
        rows = [r for r in self._entries() if r["job"] == f"table:{name}"]
        return max(rows, key=lambda r: r["seq"])["snapshot"] if rows else None

    def has_table(self, name: str) -> bool:
        return self._snapshot_of(name) is not None

    def table(self, name: str, schema: StructType) -> DataFrame:
        """The current rows of a table; none if it was never published."""
        path = self._snapshot_of(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def write(self, rows: DataFrame) -> str:
        """Write a snapshot that no reader sees before it is published."""
        return self._write_snapshot(self.next_seq(), rows)

    def publish(self, snapshots: dict[str, str], runs: DataFrame | None = None) -> None:
        """Make snapshots current by table name, and record ``runs``, in one write.

        ``runs`` has some of the ledger's columns.
        """
        named = self.spark.createDataFrame(
            [(f"table:{name}", path) for name, path in snapshots.items()], "job string, snapshot string")
        rows = named if runs is None else named.unionByName(runs, allowMissingColumns=True)
        missing = [f for f in LEDGER_SCHEMA.fields if f.name not in rows.columns]
        self._write_ledger(self.next_seq(), rows.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in missing}))
