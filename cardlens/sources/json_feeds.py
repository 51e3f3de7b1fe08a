"""Readers for the two feeds delivered as one JSON object each.

Fraud labels arrive as ``{"target": {"<transaction id>": "Yes" | "No", ...}}``,
one object with millions of members: far too large to parse as one value.
The file is read as text split at commas, which Spark reads in parallel
byte ranges; every piece then holds at most one member, whose key and value
are taken out with a regular expression.  A label that holds a comma is cut,
but its key stays in the first piece, and a cut label can't be "Yes".  Numeric
keys must occur only inside ``target``.  Line breaks and indentation do not
matter, so pretty-printed and single-line files read the same.

The merchant-code lookup is bounded by the four-digit code space, so it is
parsed whole as a JSON map, which decodes every escape exactly; when a key
repeats, the member that comes last wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.sources.figures import report_figure

# The key of one member of the label object, and a whole member marked as fraud.
LABEL_KEY = r'"([0-9]+)"\s*:'
FRAUD_MEMBER = r'"[0-9]+"\s*:\s*"Yes"'


def read_label_object(spark: SparkSession, path: str, report_to: str | None = None) -> DataFrame:
    """(transaction_id, is_fraud 0/1) per member; repeated keys are kept.

    is_fraud is 1 exactly when the value is the JSON string "Yes"; any other
    string and null give 0.  With ``report_to`` the number of entries read is
    printed and stored beside that path (one extra pass over the file).
    """
    pieces = spark.read.text(path, lineSep=",")
    key = F.regexp_extract("value", LABEL_KEY, 1)
    rows = (pieces.where(key != "")
            .select(key.cast("long").alias("transaction_id"),
                    F.col("value").rlike(FRAUD_MEMBER).cast("int").alias("is_fraud")))
    if report_to:
        report_figure(spark, report_to, "entries_read", rows.count())
    return rows


def read_mcc_object(spark: SparkSession, path: str) -> DataFrame:
    """(mcc_code, mcc_description) from a {"<code>": "<description>"} object."""
    doc = spark.read.text(path, wholetext=True)
    members = doc.select(F.posexplode(F.from_json("value", "map<string,string>")))
    return (members.groupBy("key")
            .agg(F.max_by("value", "pos").alias("mcc_description"))
            .select(F.col("key").cast("long").alias("mcc_code"), "mcc_description"))


def json_string(c) -> F.Column:
    """A column as a JSON value: a quoted, escaped string, or null."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)
