"""The Spark database that jobs write their tables to.

Loaded tables, such as the raw ones, keep each load in a partition of its own.
A load counts once the table ``loads`` lists it, which is written last; so one
stopped half way leaves all tables as they were, and repeating it, or a
micro-batch, replaces its own rows only.  A load that replaces hides all earlier
ones.  Derived tables are built under a new name and then published.

Either way, readers use views with the plain names: any Spark job that shares
the catalog can select from them, and no file is deleted under a reader.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

_LOADS = "load_id string, replaces boolean, finished_at timestamp"
_CURRENT = "current_loads"
_WITHDRAWN = "withdrawn_rows"
_WITH_LOADS = "_with_loads"
_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return d.rstrip("/")


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "_" + uuid.uuid4().hex[:12]


class Database:
    """One database of the session's catalog, made if absent in ``folder``
    (default: where the catalog keeps its databases)."""

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        self.spark, self.name = spark, name
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}" + (f" LOCATION '{folder}'" if folder else ""))
        self._create("loads", _LOADS)
        if not self.exists(_CURRENT):
            spark.sql(f"""CREATE VIEW IF NOT EXISTS {name}.{_CURRENT} AS SELECT load_id FROM {name}.loads
                          WHERE finished_at >= (SELECT coalesce(max(CASE WHEN replaces THEN finished_at END),
                                                                min(finished_at)) FROM {name}.loads)""")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Database:
        """A new, empty database under the session's shared checkpoint folder."""
        name = f"{label}_{new_run_id()}".lower()
        return cls(spark, name, f"{shared_dir(spark)}/ratioflow/{name}")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def read(self, table: str) -> DataFrame:
        """The current rows of a loaded or derived table."""
        return self.spark.table(f"{self.name}.{table}")

    def read_with_loads(self, table: str) -> DataFrame:
        """The current rows of a loaded table and the ``load_id`` of each."""
        return self.spark.table(f"{self.name}.{table}{_WITH_LOADS}")

    def current_loads(self) -> DataFrame:
        """The ``load_id`` of every load that counts."""
        return self.spark.table(f"{self.name}.{_CURRENT}")

    def tables(self, pattern: str = "*") -> list[str]:
        """Names of loaded and derived tables that match a pattern, in order."""
        found = self.spark.catalog.listTables(self.name, pattern)
        return sorted(t.name for t in found if t.tableType == "VIEW" and not t.isTemporary
                      and t.name != _CURRENT and not t.name.endswith(_WITH_LOADS))

    def _create(self, table: str, columns: str) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name}.{table} ({columns}) USING parquet PARTITIONED BY (load_id)")

    def _write_load(self, table: str, rows: DataFrame, load_id: str) -> None:
        """Write the partition ``load_id`` of a table, in place of what it held."""
        target, settings = f"{self.name}.{table}", rows.sparkSession.conf
        before = settings.get(_OVERWRITE)
        settings.set(_OVERWRITE, "dynamic")  # only partitions that are written, not the whole table
        try:
            (rows.withColumn("load_id", F.lit(load_id)).select(*self.spark.table(target).columns)
             .write.insertInto(target, overwrite=True))
        finally:
            settings.set(_OVERWRITE, before)

    def add_load(self, load_id: str, tables: Mapping[str, DataFrame], replaces: bool = False) -> None:
        """Add rows to several tables, all or none.  ``replaces``: the rows take
        the place of every earlier load, in all tables."""
        for table, rows in tables.items():
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            self._create(f"{table}_by_load", f"{columns}, load_id string")
            self._write_load(f"{table}_by_load", rows, load_id)
        self._finish(load_id, replaces)
        for table, rows in tables.items():
            if not self.exists(table):
                self._show(table)

    def adopt(self, paths: Mapping[str, str]) -> None:
        """Take existing Parquet tables as the first load, where they lie."""
        for table, path in paths.items():
            self.spark.catalog.createTable(f"{self.name}.{table}_adopted", path=path, source="parquet")
            adopted = self.spark.table(f"{self.name}.{table}_adopted")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in adopted.schema)
            self._create(f"{table}_by_load", f"{columns}, load_id string")
            self._show(table)
        self._finish("adopted", True)

    def _finish(self, load_id: str, replaces: bool) -> None:
        row = self.spark.range(1).select(F.lit(replaces).alias("replaces"),
                                         F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("finished_at"))
        self._write_load("loads", row, load_id)

    def _show(self, table: str, create: str = "CREATE VIEW IF NOT EXISTS") -> None:
        """Give readers the rows of loads that count, less the withdrawn ones.

        Both lists have a short row a load, and most rows of a table may belong to
        one load.  So the lists are sent to the rows: shuffled by load, the rows
        would all meet in one task."""
        loaded, columns = f"{self.name}.{table}_by_load", self.spark.table(f"{self.name}.{table}_by_load").columns
        rows = f"SELECT * FROM {loaded}"
        if self.exists(f"{table}_adopted"):
            rows += f" UNION ALL SELECT *, 'adopted' FROM {self.name}.{table}_adopted"
        kept = ""
        if "ingested_at" in columns and self.exists(_WITHDRAWN):
            kept = f"LEFT ANTI JOIN {self.name}.{_WITHDRAWN} w ON w.from_load = r.load_id AND w.stamp = r.ingested_at"
        self.spark.sql(f"{create} {self.name}.{table}{_WITH_LOADS} AS SELECT /*+ BROADCAST(c, w) */ * FROM ({rows}) r {kept} "
                       f"LEFT SEMI JOIN {self.name}.{_CURRENT} c ON c.load_id = r.load_id")
        names = ", ".join(f"`{c}`" for c in columns if c != "load_id")
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name}.{table} AS SELECT {names} FROM {self.name}.{table}{_WITH_LOADS}")

    def withdraw(self, stamps: DataFrame) -> None:
        """Hide the rows that the given loads brought with the given load stamps
        (``load_id``, ``ingested_at``), in all loaded tables at once.  They stay
        on storage, and loading them again makes them count again."""
        if not self.exists(_WITHDRAWN):
            self._create(_WITHDRAWN, "from_load string, stamp timestamp, load_id string")
        for table in self.tables():  # views heed the list before it names any row
            if self.exists(f"{table}_by_load"):
                self._show(table, "CREATE OR REPLACE VIEW")
        rows = stamps.select(F.col("load_id").alias("from_load"), F.col("ingested_at").alias("stamp"))
        self._write_load(_WITHDRAWN, rows, new_run_id())

    def build(self, table: str, rows: DataFrame, bucket_by: str | None = None) -> str:
        """Write a new version of a derived table and return that version's name,
        for ``read``.  Readers of the table don't see it before :meth:`publish`.  With
        ``bucket_by``, later joins and aggregates on that column need no shuffle
        of the table."""
        version = f"{table}_{new_run_id()}".lower()
        if bucket_by:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).saveAsTable(f"{self.name}.{version}")
        else:
            rows.write.saveAsTable(f"{self.name}.{version}")
        return version

    def publish(self, versions: Mapping[str, str]) -> None:
        """Make built versions the current ones of their tables."""
        for table, version in versions.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{table} AS SELECT * FROM {self.name}.{version}")

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Build and publish one derived table; returns it as written."""
        version = self.build(table, rows)
        self.publish({table: version})
        return self.read(version)
