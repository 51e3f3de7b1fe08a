"""Where the tables of a finished build lie, deliveries taken in later included.

A build keeps each table in a folder of its own. Every later delivery has a
numbered folder beside them: with its own transactions, which add to those
before, and with a new version of every other table. A delivery counts from the
moment that its report is complete, which is written last. A new build has a new
name and so begins without deliveries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Tables to which a delivery adds rows. It replaces all others.
GROWING = ("transactions", "fact_transactions")


def is_complete(spark: SparkSession, table_dir: str) -> bool:
    """Whether a written table's job committed: Spark leaves ``_SUCCESS``
    only after every task's files have been published."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def name_build(spark: SparkSession, build_dir: str) -> None:
    """Give the build in this folder a new name, which parts it from earlier deliveries."""
    name = spark.createDataFrame([(uuid.uuid4().hex,)], "name string").coalesce(1)
    name.write.mode("overwrite").parquet(f"{build_dir}/checks/build_name")


def delivery_folders(spark: SparkSession, build_dir: str) -> tuple[list[str], str | None]:
    """The folders of the deliveries taken in, oldest first, and the one for the next.

    The latter is None where no build was ever made.
    """
    named = f"{build_dir}/checks/build_name"
    if not is_complete(spark, named):
        return [], None
    root = f"{build_dir}/deliveries/{spark.read.parquet(named).first().name}"
    taken = 0
    while is_complete(spark, f"{root}/{taken}/report"):
        taken += 1
    return [f"{root}/{i}" for i in range(taken)], f"{root}/{taken}"


def table_folders(spark: SparkSession, build_dir: str, layer: str, name: str) -> list[str]:
    """The folders that together hold the current rows of one table."""
    later, _ = delivery_folders(spark, build_dir)
    folders = [f"{folder}/{layer}/{name}" for folder in (build_dir, *later)]
    return folders if name in GROWING else folders[-1:]


def built_table(spark: SparkSession, build_dir: str, layer: str, name: str) -> DataFrame:
    """One table of a finished build; refused if a write of it did not commit."""
    folders = table_folders(spark, build_dir, layer, name)
    for folder in folders:
        if not is_complete(spark, folder):
            raise RuntimeError(f"{folder} is incomplete: its write did not commit")
    return spark.read.parquet(*folders)
