"""Late-arrival report: how far behind the stream's progress rows arrive.

Arrival order is the order rows were delivered: by file (modification time,
then name) and by row position inside the file (Parquet ``row_index``).  The
stream's progress when a row arrives is the latest transaction time among
all rows delivered before it; a row is late by how much its own time lies
behind that progress.

The running maximum is a distributed prefix scan, never a single-task
window: rows are cut into fixed-size blocks of consecutive positions, the
maximum of each block is computed in parallel, the small table of block
maxima (one short row per block and file, sorted on disk if need be) is scanned in order, and each block then needs
only its own rows plus one carried-in value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.parsing import channel, money, ratio
from cardlens.schemas import RAW_TRANSACTIONS
from cardlens.sources.raw import check_schema

BLOCK_ROWS = 1 << 16

# Delay classes, in order: (upper bound in seconds exclusive, label).
DELAY_CLASSES = [(1, "on time"), (3600, "under 1 hour"), (86400, "1 to 24 hours"),
                 (7 * 86400, "1 to 7 days")]
DELAY_OTHER = "7 days or more"


def arrival_delays(spark: SparkSession, source: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every delivered row with its arrival progress and delay in seconds."""
    raw = spark.read.parquet(source)
    check_schema(raw.schema, RAW_TRANSACTIONS, source)
    rows = raw.select(
        "id", "date", channel(F.col("use_chip")).alias("channel"),
        money(F.col("amount")).alias("amount"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    rows = rows.withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)))
    block_key = ["_mtime", "_file", "_block"]
    # One row per block: the carried-in progress is the running maximum of
    # all earlier blocks, a scan over rows / block_rows entries.
    blocks = rows.groupBy(*block_key).agg(F.max("date").alias("_block_max"))
    earlier = Window.orderBy(*block_key).rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*block_key, F.max("_block_max").over(earlier).alias("_carried"))
    within = (Window.partitionBy(*block_key).orderBy("_row")
              .rowsBetween(Window.unboundedPreceding, -1))
    progressed = (rows.withColumn("_inside", F.max("date").over(within))
                  .join(carried, block_key, "left"))
    progress = F.greatest(F.col("_carried"), F.col("_inside"))
    # Zone-free difference: both sides are local timestamps without a zone.
    delay = F.timestamp_diff("SECOND", F.col("date"), progress)
    return progressed.select(
        F.col("id").alias("transaction_id"), F.col("date").alias("transaction_ts"),
        "channel", "amount", progress.alias("progress_ts"),
        F.greatest(F.coalesce(delay, F.lit(0)), F.lit(0)).cast("long").alias("delay_seconds"))


def delay_class(seconds) -> F.Column:
    expr = None
    for bound, label in DELAY_CLASSES:
        cond = seconds < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(DELAY_OTHER)


def late_arrival_report(delays: DataFrame) -> DataFrame:
    """Rows, share of the channel's rows, value and worst delay per channel
    and delay class."""
    g = (delays.groupBy("channel", delay_class(F.col("delay_seconds")).alias("delay_class"))
         .agg(F.count(F.lit(1)).alias("rows"),
              F.sum("amount").alias("total_value"),
              F.max("delay_seconds").alias("max_delay_seconds")))
    # Channels times five classes: a bounded set of groups.
    per_channel = Window.partitionBy("channel")
    return g.select("channel", "delay_class", "rows",
                    ratio(F.col("rows"), F.sum("rows").over(per_channel))
                    .alias("share_of_channel_rows"),
                    "total_value", "max_delay_seconds")
