"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardlens.schemas import RAW_TRANSACTIONS
from cardlens.sources.raw import check_schema


def feed_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed as a stream.

    ``source`` is a folder the feed's Parquet files land in, optionally
    followed by ``::`` and a file-name pattern (``folder::part-*.parquet``).
    The declared schema is checked against the files already present, then
    imposed on the stream. Files of any age are read: by default, Spark skips
    those much older than the newest one.
    """
    folder, _, pattern = source.partition("::")
    batch = spark.read
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if pattern:
        batch = batch.option("pathGlobFilter", pattern)
        reader = reader.option("pathGlobFilter", pattern)
    try:
        present = batch.parquet(folder).schema
    except AnalysisException:
        present = None  # nothing has landed yet; the declared schema applies
    if present is not None:
        check_schema(present, schema, source)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def transaction_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw transaction feed as a stream, see ``feed_stream``."""
    return feed_stream(spark, source, RAW_TRANSACTIONS, max_files_per_trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def upsert_log_writer(path: str):
    """foreachBatch sink for update-mode aggregations.

    Each micro-batch's changed groups are written to their own
    ``batch_id=N`` folder, replacing that folder if the batch is replayed
    after a failure, so the log holds every batch exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers N of the folders ``prefix``N under ``path``, in order."""
    fs, p = _file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))


def latest_by_key(spark: SparkSession, path: str, keys: list[str], values: list[str],
                  schema: StructType, batches_per_snapshot: int = 20) -> DataFrame:
    """Current value of every group: its row from the latest batch that changed it.

    Call it after a run has ended. Once ``batches_per_snapshot`` batches have
    gathered, the current values are written as a snapshot, so that later calls
    read that and the batches after it. Earlier batches stay where they are.
    """
    path = path.rstrip("/")
    snapshots = f"{path}_snapshots"
    done = [n for n in numbered_folders(spark, snapshots, "upto=")
            if path_exists(spark, f"{snapshots}/upto={n}/_SUCCESS")]
    upto = max(done, default=-1)
    newer = [n for n in numbered_folders(spark, path, "batch_id=") if n > upto]
    columns = [*keys, *values, "batch_id"]
    parts = []
    if done:
        parts.append(spark.read.parquet(f"{snapshots}/upto={upto}").select(*columns))
    if newer:
        parts.append(spark.read.option("basePath", path)
                     .parquet(*(f"{path}/batch_id={n}" for n in newer)).select(*columns))
    if not parts:
        return spark.createDataFrame([], schema).select(*keys, *values)
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    current = (reduce(DataFrame.union, parts).groupBy(*keys)
               .agg(newest, F.max("batch_id").alias("batch_id")).select(*keys, "_v.*", "batch_id"))
    if len(newer) >= batches_per_snapshot:
        current.write.mode("overwrite").parquet(f"{snapshots}/upto={newer[-1]}")
        current = spark.read.parquet(f"{snapshots}/upto={newer[-1]}")
    return current.select(*keys, *values)
