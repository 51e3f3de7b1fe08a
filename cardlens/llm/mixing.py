"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of blocks of equally many words. Blocks go to the sources by the
highest quotients of target / (2 * blocks so far + 1), then in the same way from
each source to its shards, which gives every shard an integer quota. Inside a
shard, the documents stand in a seeded order and the quota is taken from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import stored
from cardlens.llm.words import WORD_PATTERN


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, null being equal to null; the keys are kept once."""
    other = right.withColumnsRenamed({k: f"other_{k}" for k in keys})
    return left.join(other, [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys], how).drop(*(f"other_{k}" for k in keys))


def apportion(parties: DataFrame, within: list[str], name: str, votes: str, seats: str) -> DataFrame:
    """Add ``won``: each party's part of ``seats`` by the highest quotients.

    ``seats`` is the same for all parties of a group ``within``. Each party's
    result is known to about half a seat per party beforehand, so only the seats
    near that bound are ranked, however many there are. Equal quotients go to the
    party that sorts first by ``name``. Votes of 0 win nothing.
    """
    group = Window.partitionBy(*within)
    share = F.col(votes) / F.sum(votes).over(group)
    slack = F.count(F.lit(1)).over(group) / 2
    bounded = (parties
               .withColumn("sure", F.when(F.col(votes) > 0, F.greatest(
                   F.lit(0), F.ceil(share * (F.col(seats) - slack) - 1.5))).otherwise(0).cast("long"))
               .withColumn("most", F.when(F.col(votes) > 0, F.floor(
                   share * (F.col(seats) + slack) + 1.5)).otherwise(0).cast("long"))
               .withColumn("open", F.col(seats) - F.sum("sure").over(group)))
    ranked = (bounded.where("most > sure")
              .withColumn("seat", F.explode(F.expr("sequence(sure, most - 1)")))
              .withColumn("rank", F.row_number().over(group.orderBy(
                  (F.col(votes) / (2 * F.col("seat") + 1)).desc(), F.col(name).asc_nulls_last(), "seat")))
              .where("rank <= open").groupBy(*within, name).agg(F.count("*").alias("more")))
    return (_joined(bounded, ranked, [*within, name], "left")
            .select(*parties.columns, (F.col("sure") + F.coalesce("more", F.lit(0))).alias("won")))


def source_targets(sources: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: float) -> DataFrame:
    """Add ``target``, the words that each source gives to the mix.

    Sources take ``weights`` in turn, by code point with null last, and share
    ``total_share`` of all words. No target exceeds ``max_repeats`` times its
    source; what lies above is shared by weight among the others. ``sources`` has
    one row per source, so its windows hold a row per source, not per document.
    """
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1)
    filled = every.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return (sources.withColumn("weight", weight.cast("double"))
            .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(total_share))
                                  - F.coalesce(F.sum("most").over(filled), F.lit(0.0)))
                        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                              F.struct("full_at", "level"))).over(every)["level"])
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")))
            .select("source", "source_size", "target"))


def _overlap(start: Column, end: Column, low: Column, high: Column) -> Column:
    return F.greatest(F.lit(0), F.least(end, high) - F.greatest(start, low))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, max_repeats: int = 2,
                block_words: int = 8, shard_words: int = 200_000, seed: int = 42,
                order_cols: tuple[str, ...] = ()) -> DataFrame:
    """Choose how many words the mix takes of each document.

    Returns one row per input row: the id, ``source``, ``size`` (its words; 0 for
    a null text), ``source_size``, ``target`` and ``taken``, which counts
    repeated words again and is at most ``max_repeats`` times the size. What is
    taken of a source is within about one block of its target. All documents
    without a source form one source. Reruns give the same result, also for rows
    that repeat an id. The seeded order comes from the id and the length of the
    text, or from ``order_cols`` where the ids differ between runs.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), *(order_cols or (F.col(id_col), F.length(text_col)))).alias("order")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, total_share, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = (apportion(targets.withColumn("blocks", blocks), [], "source", "target", "blocks")
              .withColumn("shards", F.ceil((F.col("source_size") + 1) / shard_words)))
    placed = (_joined(sized, quotas.withColumnRenamed("won", "source_blocks"), ["source"])
              .withColumn("shard", F.pmod("order", "shards")))
    shards = (placed.groupBy("source", "shard")
              .agg(F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks")))
    shares = apportion(shards, ["source"], "shard", "shard_size", "source_blocks").select(
        "source", "shard", "shard_size",
        F.least(F.col("won") * block_words, F.col("shard_size") * max_repeats).alias("words"))

    before = Window.partitionBy("source", "shard").orderBy("order", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    laid = (_joined(placed, shares, ["source", "shard"])
            .withColumn("end", F.sum("size").over(before)).withColumn("start", F.col("end") - F.col("size"))
            .withColumn("rest", F.when(F.col("shard_size") > 0, F.expr("words % nullif(shard_size, 0)")).otherwise(0))
            .withColumn("from", F.when(F.col("shard_size") > 0, F.expr(
                f"pmod(xxhash64({seed}, source, shard), nullif(shard_size, 0)) div {block_words} * {block_words}")).otherwise(0))
            .withColumn("to", F.col("from") + F.col("rest")))
    taken = (F.coalesce(F.expr("words div nullif(shard_size, 0)"), F.lit(0)) * F.col("size")
             + _overlap(F.col("start"), F.col("end"), F.col("from"), F.col("to"))
             + _overlap(F.col("start"), F.col("end"), F.lit(0), F.col("to") - F.col("shard_size")))
    return laid.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
