"""Each operator applied to the whole of the tables it is meant for."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import (decontamination, language, line_quality, mixing, neighbours, ranking, secrets, sharding, simhash,
                          substrings, surrogates, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, those removed as repeated, and a digest of the rest."""
    cut = substrings.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of each document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    predict = profiles.predict()
    return (docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with target weights per source takes of each document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of each document."""
    return sharding.place_on_shards(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages that documents hold, with their edits."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of each document, learned from the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_severity(docs, toxicity.learn_severity(docs, _table(spark, data_dir, "labels")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts with personal data replaced by surrogates.

    The key comes from the setting ``spark.cardlens.surrogateKey``; without it,
    each run draws its own, and surrogates of different runs don't agree.
    """
    key = spark.conf.get("spark.cardlens.surrogateKey", "") or token_hex(32)
    return surrogates.replace_personal_data(_table(spark, data_dir, "documents"), key)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts, a digest and all positions."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return lambda s: s["kind"] == kind
    base = [r.kind for r in secrets.BASE_RULES]
    counts = [F.size(F.filter("spans", of_kind(k))).cast("long").alias(f"n_{k}") for k in base]
    return secrets.find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by its lines, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, data_dir, "labels").where(~held_out)
    score = line_quality.quality_of(line_quality.learn_quality(docs, labels))
    return (docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
