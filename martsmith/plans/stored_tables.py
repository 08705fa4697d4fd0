"""Warehouse tables in Spark's catalog, one partition per delivery.

A table is a view over an external Parquet table that is partitioned by delivery. Rows are written to a new folder
first. One catalog statement then makes that folder the delivery's partition, so readers see all of its rows or none.
A delivery that is stored again takes the place of its earlier rows, and a table that is built anew gets a new
Parquet table, to which the view is switched. No files are deleted.

Tables are found by the catalog. With a metastore they outlive the application.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StoredTable:
    """The table ``name`` of ``database``, with its files under ``folder``.

    A delivery can have several parts. Those after the first hold rows that replace all earlier ones with the same
    ``key``; readers leave the replaced rows out.
    """

    def __init__(self, spark: SparkSession, database: str, name: str, folder: str, key: str | None = None):
        self.spark, self.database, self.folder, self.key = spark, database, folder.rstrip("/"), key
        self.name = f"{database}.{name}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _files(self) -> str:
        """The Parquet table that the view now shows."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('files')").first().value

    def deliveries(self) -> list[str]:
        """The names of the stored deliveries, oldest first."""
        if not self.exists():
            return []
        parts = self.spark.sql(f"SHOW PARTITIONS {self._files()}").collect()
        return sorted({r.partition.split("/")[0].split("=", 1)[1] for r in parts})

    def _select(self, files: str, columns: list[str], where: str = "true") -> str:
        query = f"SELECT {', '.join(f's.`{c}`' for c in columns)} FROM {files} s WHERE {where.format('s')}"
        if self.key:
            query += (f" AND NOT EXISTS (SELECT 1 FROM {files} r WHERE r.part > 0 AND {where.format('r')}"
                      f" AND r.{self.key} = s.{self.key} AND r.delivery > s.delivery)")
        return query

    def read(self, before: str | None = None, after: str | None = None) -> DataFrame:
        """The table's rows; with ``before``, as they were before that delivery; with ``after``, those of later ones."""
        if before is None and after is None:
            return self.spark.table(self.name)
        where = " AND ".join([*([f"{{0}}.delivery < '{before}'"] if before is not None else []),
                              *([f"{{0}}.delivery > '{after}'"] if after is not None else [])])
        return self.spark.sql(self._select(self._files(), self.spark.table(self.name).columns, where))

    def put(self, delivery: str, *parts: DataFrame) -> DataFrame:
        """Store the rows of a delivery, in place of those that it had."""
        self._store(self._files(), delivery, parts)
        return self.read()

    def create(self, delivery: str, rows: DataFrame) -> DataFrame:
        """Build the table anew from ``rows``, which replace all that it held."""
        files = f"{self.name}_{uuid.uuid4().hex[:12]}"
        empty = self.spark.createDataFrame([], rows.schema).select("*", F.lit("").alias("delivery"), F.lit(0).alias("part"))
        empty.write.partitionBy("delivery", "part").option("path", f"{self.folder}/{uuid.uuid4().hex}").saveAsTable(files)
        self._store(files, delivery, [rows])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('files' = '{files}') AS "
                       f"{self._select(files, rows.columns)}")
        return self.read()

    def _store(self, files: str, delivery: str, parts: Sequence[DataFrame]) -> None:
        stored = {r.partition for r in self.spark.sql(f"SHOW PARTITIONS {files}").collect()}
        new = []
        for i, part in enumerate(parts):
            path, partition = f"{self.folder}/{uuid.uuid4().hex}", f"PARTITION (delivery = '{delivery}', part = {i})"
            part.write.option("compression", "zstd").parquet(path)
            if f"delivery={delivery}/part={i}" in stored:
                self.spark.sql(f"ALTER TABLE {files} {partition} SET LOCATION '{path}'")
            else:
                new.append(f"{partition} LOCATION '{path}'")
        if new:
            self.spark.sql(f"ALTER TABLE {files} ADD {' '.join(new)}")
