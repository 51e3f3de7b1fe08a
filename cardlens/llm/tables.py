"""Intermediate tables in the shared working folder.

A written table cuts the lineage, so that losing an executor later doesn't repeat
the work before it, and it tells the planner its true size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cardlens.session import work_root


class Stored:
    """A table written once by this run, which may also remove it."""

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._path = f"{work_root(self._spark)}/cardlens/tables/{uuid.uuid4().hex}"
        rows.write.parquet(self._path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._path)

    def drop(self) -> None:
        """Remove the table's files, once nothing reads it any more."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared working folder and read them from there."""
    return Stored(rows).rows


def stored_by(rows: DataFrame, key: str) -> DataFrame:
    """Write ``rows`` in buckets of ``key``, so that no later join on it shuffles them again."""
    spark, name = rows.sparkSession, f"cardlens_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(buckets, key).write.bucketBy(buckets, key).option("compression", "zstd")
     .option("path", f"{work_root(spark)}/cardlens/tables/{name}").saveAsTable(name, format="parquet"))
    return spark.table(name)
