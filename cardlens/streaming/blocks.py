"""A table that a stream keeps current by replacing only the blocks it touches.

Rows belong to blocks. A micro-batch writes new versions of the blocks it changes
into a folder of its own and then a list that names the newest version of every
block. That list is the commit: a batch that stopped before it left nothing
behind, and one that is run again replaces its own folder. Readers take the
newest list, so they see whole batches only. Earlier versions stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.streaming.sources import numbered_folders, path_exists

VERSIONS = "block long, version long"


class BlockTable:
    """Rows of ``schema`` under ``folder``; their last column is ``block``, a whole number."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark, self._schema = spark, schema
        self._rows, self._lists = f"{folder}/rows", f"{folder}/versions"

    def _versions(self, before: int | None) -> DataFrame:
        done = [n for n in numbered_folders(self._spark, self._lists, "upto=")
                if (before is None or n < before) and path_exists(self._spark, f"{self._lists}/upto={n}/_SUCCESS")]
        if not done:
            return self._spark.createDataFrame([], VERSIONS)
        return self._spark.read.schema(VERSIONS).parquet(f"{self._lists}/upto={done[-1]}")

    def rows(self, before: int | None = None, blocks: DataFrame | None = None) -> DataFrame:
        """Current rows, or those before a batch; only of ``blocks`` (a column ``block``) if given."""
        if not path_exists(self._spark, self._rows):
            return self._spark.createDataFrame([], self._schema)
        # The filter, though always true, lets the planner prune the scan to the folders listed.
        versions = self._versions(before).where("version >= 0")
        if blocks is not None:
            versions = versions.join(blocks, "block", "left_semi")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self._schema)
        return (self._spark.read.schema(f"{columns}, version long").parquet(self._rows)
                .join(versions, ["version", "block"], "left_semi").select(*self._schema.names))

    def replace(self, batch_id: int, changed: DataFrame) -> None:
        """Make ``changed`` the whole content of all blocks that occur in it."""
        path = f"{self._rows}/version={batch_id}"
        # Gathers small blocks into one file each and splits large ones, by their measured size.
        changed.hint("rebalance", "block").write.mode("overwrite").partitionBy("block").parquet(path)
        new = (self._spark.read.schema(self._schema).parquet(path).select("block").distinct()
               .withColumn("version", F.lit(batch_id).cast("long")))
        kept = self._versions(batch_id).join(new, "block", "left_anti").select("block", "version")
        kept.union(new).coalesce(1).write.mode("overwrite").parquet(f"{self._lists}/upto={batch_id}")
