"""One name for all spellings of a merchant's city.

Spellings are compared without accents, case and doubled spaces. Two that then still
differ by one character belong together if they share a zip code. Such pairs are
found by what is left when one character is taken out, so no name is compared with
all others.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import work_root


def plain(name: str) -> str:
    """The name without accents, in lower case, with single spaces."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join(letters.lower().split())


def _spellings(transactions: DataFrame) -> DataFrame:
    """Rows per state, spelling and zip code, with the spelling's plain form and its ``node``, a key of state and form."""
    @F.arrow_udf("plain string, spaced string")
    def tidied(names: pa.Array) -> pa.Array:
        names = names.to_pylist()
        return pa.StructArray.from_arrays([pa.array(map(plain, names), pa.string()), pa.array([" ".join(n.split()) for n in names], pa.string())],
                                          ["plain", "spaced"])
    counted = (transactions.where("merchant_city IS NOT NULL").select("id", "merchant_state", "merchant_city", F.nanvl("zip", F.lit(None)).alias("zip"))
               .dropDuplicates(["id"]).groupBy("merchant_state", "merchant_city", "zip").agg(F.count("*").alias("n")))
    state = F.coalesce(F.concat(F.lit("in "), "merchant_state"), F.lit("nowhere"))
    return (counted.withColumn("tidied", tidied("merchant_city")).select("*", "tidied.*").drop("tidied")
            .withColumn("node", F.md5(F.concat_ws("\0", state, "plain"))))


def _near_names(spellings: DataFrame) -> DataFrame:
    """Links between forms of a state that share a zip code and differ by one character: ``node``, ``other``."""
    forms = spellings.where("zip IS NOT NULL").select("merchant_state", "zip", "node", "plain").distinct()
    # A form meets another at a place if both are equal without the character there, or if one lacks it.
    size = F.length("plain")
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(i.alias("at"), F.md5(F.concat(
        F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, size))).alias("rest")))
    whole = F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.struct(i.alias("at"), F.md5("plain").alias("rest")))
    meeting = (forms.where(size > 0).select("merchant_state", "zip", "node", F.explode(F.concat(without, whole)).alias("key"))
               .select("merchant_state", "zip", "node", "key.*"))
    # All that meet at one place are one character apart, so links to the first of them suffice.
    first = F.min("node").over(Window.partitionBy("merchant_state", "zip", "at", "rest"))
    return meeting.select("node", first.alias("other")).where("node <> other").distinct()


def _clusters(links: DataFrame) -> DataFrame:
    """Cluster of each linked ``node``: every node takes over the least name it hears of, until none changes."""
    both = links.union(links.select("other", "node")).checkpoint()
    known = both.groupBy("node").agg(F.least("node", F.min("other")).alias("cluster")).checkpoint()
    while True:
        heard = both.join(known.select(F.col("node").alias("other"), "cluster"), "other").groupBy("node").agg(F.min("cluster").alias("heard"))
        following = known.join(heard, "node").select("node", F.least("cluster", "heard").alias("cluster"), (F.col("heard") < F.col("cluster")).alias("changed")).checkpoint()
        known = following.drop("changed")
        if following.where("changed").isEmpty():
            return known


def merchant_city_names(transactions: DataFrame) -> DataFrame:
    """Each spelling of a city in the raw ``transactions``, by state, with its rows and its common name.

    The common name is the cluster's most frequent spelling, with its spaces tidied.
    Repeated rows count once.
    """
    work_root(transactions.sparkSession)
    spellings = _spellings(transactions).checkpoint()
    names = (spellings.groupBy("merchant_state", "merchant_city", "spaced", "node").agg(F.sum("n").alias("txn_count"))
             .join(_clusters(_near_names(spellings)), "node", "left").withColumn("cluster", F.coalesce("cluster", "node")))
    best = F.min(F.struct(-F.col("txn_count"), "merchant_city", "spaced"))["spaced"]
    return (names.join(names.groupBy("cluster").agg(best.alias("city_name")), "cluster")
            .select("merchant_state", "merchant_city", "txn_count", "city_name"))
