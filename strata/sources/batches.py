"""Tables that grow batch by batch and never change what earlier batches wrote.

Every batch writes its rows of each table into folders of its own. Only then does one
small file in the store's log name these folders, which commits the batch for all tables
at once. Readers take the folders that the log names, so a batch that stopped halfway
counts for nothing and can simply run again. One batch runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from strata.plans.quality import row_counts
from strata.sources.sinks import cast_to_schema, ensure_database, write_parquet
from strata.schemas import struct
from strata.sources.tables import session_setting

# Each batch joins tables that keep growing. Only tables smaller than this go whole through
# the driver, so that the sum over many batches stays small.
BROADCAST_LIMIT = "1m"
LOG_DDL = "batch INT, table_name STRING, folder STRING, added_rows BIGINT, total_rows BIGINT"


class BatchStore:
    """The tables in ``schemas`` (name to columns) under the folder ``root``; each is also
    a view in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str, schemas: Mapping[str, str]) -> None:
        self.spark, self.root, self.database, self.schemas = spark, root.rstrip("/"), database, schemas
        self._pending: dict[str, str] = {}
        self._log: list[Row] = self.log().collect()

    def log(self) -> DataFrame:
        """One row per committed batch and table, with the rows added and those in total."""
        try:
            return self.spark.read.schema(LOG_DDL).option("recursiveFileLookup", "true").parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_DDL)

    def has(self, batch: int) -> bool:
        return any(row.batch == batch for row in self._log)

    def total(self, name: str) -> int:
        return sum(row.added_rows for row in self._log if row.table_name == name)

    def _folders(self, name: str) -> list[str]:
        return [row.folder for row in self._log if row.table_name == name and row.added_rows]

    def read(self, name: str) -> DataFrame:
        """The rows that all committed batches gave the table."""
        schema = struct(self.schemas[name])
        paths = [f"{self.root}/{name}/{folder}" for folder in self._folders(name)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the running batch's rows of a table; returns them read back."""
        self._pending[name] = uuid.uuid4().hex
        schema = struct(self.schemas[name])
        with session_setting(self.spark, "spark.sql.autoBroadcastJoinThreshold", BROADCAST_LIMIT):
            path = write_parquet(cast_to_schema(rows, schema), f"{self.root}/{name}/{self._pending[name]}")
        return self.spark.read.schema(schema).parquet(path)

    def commit(self, batch: int) -> None:
        """Make the rows written since the last commit part of their tables."""
        pending, self._pending = self._pending, {}
        written = {n: self.spark.read.schema(struct(self.schemas[n])).parquet(f"{self.root}/{n}/{f}") for n, f in pending.items()}
        added = {r.table_name: r.row_count for r in row_counts(written).collect()}
        rows = [
            Row(batch=batch, table_name=n, folder=f, added_rows=added[n], total_rows=self.total(n) + added[n]) for n, f in pending.items()
        ]
        log = self.spark.createDataFrame(rows, LOG_DDL).coalesce(1)
        write_parquet(log, f"{self.root}/log/{batch}-{uuid.uuid4().hex}")
        first, self._log = not self._log, [*self._log, *rows]
        self.publish([name for name in pending if first or added[name]])

    def publish(self, names: Iterable[str] | None = None) -> None:
        """Point the views of some tables, or of all, at all committed rows."""
        ensure_database(self.spark, self.database)
        for name in self.schemas if names is None else names:
            columns = struct(self.schemas[name]).fields
            if folders := self._folders(name):
                names = ", ".join(f"`{c.name}`" for c in columns)
                query = f"SELECT {names} FROM parquet.`{self.root}/{name}/{{{','.join(folders)}}}`"
            else:
                nothing = ", ".join(f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in columns)
                query = f"SELECT {nothing} WHERE false"
            self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS {query}")
