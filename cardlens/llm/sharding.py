"""Placement of documents on shards by a permutation-filled lookup table.

The method of Eisenbud et al. ("Maglev", 2016): every shard prefers the slots of
a prime-sized table in an order of its own, and the shards take turns claiming
their next free slot. All get equally many slots, to within one, and adding or
removing a shard moves little else. A document's key is hashed to a slot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table: a prime, and the bound on what is broadcast.
SLOTS = 65_537


def fill_table(shards: int, slots: int = SLOTS) -> list[int]:
    """Owner of each slot. ``slots`` is a prime and at least ``shards``."""
    if not 1 <= shards <= slots:
        raise ValueError(f"the number of shards must lie between 1 and {slots}")
    digests = [hashlib.sha256(f"shard {i}".encode()).digest() for i in range(shards)]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, left = [-1] * slots, slots
    while True:
        for i in range(shards):
            while owner[place[i]] >= 0:
                place[i] = (place[i] + skip[i]) % slots
            owner[place[i]] = i
            left -= 1
            if not left:
                return owner


def lookup_table(spark: SparkSession, shards: int) -> DataFrame:
    """The filled table as rows of ``slot`` and ``shard``; always ``SLOTS`` rows."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards)))), ",")
    return spark.range(1).select(F.posexplode(owners)).select(
        F.col("pos").cast("long").alias("slot"), F.col("col").cast("int").alias("shard"))


def with_shard(docs: DataFrame, key_hash: Column, shards: int = 64) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by a hash of its key that is never null."""
    return (docs.withColumn("slot", F.pmod(key_hash, F.lit(SLOTS)))
            .join(F.broadcast(lookup_table(docs.sparkSession, shards)), "slot"))


def place_on_shards(docs: DataFrame, shards: int = 64, key_col: str = "doc_id") -> DataFrame:
    """Give every row its shard, from 0, by a hash of its key.

    Returns one row per input row: the key, ``slot`` and ``shard``. Equal keys
    share a shard; a null key has one too.
    """
    return with_shard(docs.select(key_col), F.xxhash64(key_col), shards).select(key_col, "slot", "shard")
