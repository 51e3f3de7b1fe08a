"""Prepares the documents of a corpus for training, stage by stage.

Each stage takes (spark, docs, data folder) and returns the documents it keeps;
``run`` writes them as Parquet and reads them again for the next stage, so a
failure repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import decontamination, language, mixing, sharding, simhash
from cardlens.llm.tables import stored
from cardlens.session import job_path


#: Characters from which on a text must resemble a learned language.
LEAST_TOLD = 20


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Rows as ``doc`` with a ``row`` that no two share, as ids may be null or repeated.

    The rows are written with it, so that every later read finds the same keys.
    Inside ``doc``, no column can clash with those of a stage.
    """
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a wanted language.

    The setting ``spark.cardlens.languages`` names the wanted ones, with commas
    between them; without it, all learned languages are wanted. Texts without a
    letter go, and so do texts of ``LEAST_TOLD`` characters or more that resemble no
    learned language more than chance would have it. Where no document names its
    language, none is learned; then every text with a letter stays.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    wanted = [x.strip() for x in spark.conf.get("spark.cardlens.languages", "").split(",") if x.strip()]
    found = profiles.predict()(F.col("text"))
    told = (F.length("text") < LEAST_TOLD) | (found["score"] > language.CHANCE)
    return docs.where(found["lang_pred"].isin(wanted or profiles.languages) & told)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id.

    Rows without an id come last; among equal ids, a hash of the text decides.
    """
    keyed = _with_row_key(docs)
    rank = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), F.xxhash64("doc.text").alias("hash"), "row")
    kept = (simhash.near_duplicates(keyed.select(rank.alias("rank"), "doc.text"), id_col="rank")
            .where("rank.row = component_id.row").select("rank.row"))
    return keyed.join(kept, "row", "left_semi").select("doc.*")


def no_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark passage."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document comes as often as the mix takes its words, rounded.
    """
    keyed = _with_row_key(docs)
    mix = mixing.mix_sources(keyed.select("row", "doc.doc_id", "doc.text", "doc.source"), id_col="row", order_cols=("doc_id", "text"))
    copies = mix.select("row", F.round(F.col("taken") / F.nullif("size", F.lit(0))).cast("int").alias("copies")).where("copies > 0")
    return keyed.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def placed_on_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document, by its id or, without one, by its text.

    An earlier column ``shard`` is replaced.
    """
    key = F.xxhash64("doc.doc_id", F.when(F.col("doc.doc_id").isNull(), F.col("doc.text")))
    return (sharding.with_shard(docs.select(F.struct("*").alias("doc")), key)
            .select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"), "shard"))


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_near_copies),
    ("benchmark passages", no_benchmark_text),
    ("source mix", mixed_sources),
    ("shards", placed_on_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = job_path(spark, data_dir, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
