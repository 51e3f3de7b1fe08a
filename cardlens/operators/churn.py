"""Customers about to go quiet: the chance of no transaction in the three months after a date.

Everything is measured at a cut-off date, from earlier rows alone. The model for the
snapshot learns from what customers did in the three months before it. The same steps
three months earlier give a backtest, whose outcome is known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.dimensions import SNAPSHOT
from cardlens.sources.figures import report_figure

MONTHS = 3
#: Days before the cut-off over which transactions are counted.
SPANS = (30, 90, 180, 365)
MEASURES = ("quiet_days", "known_days", "transactions", *(f"last_{n}" for n in SPANS))


def _month_ends_before(snapshot: dt.date, months: int) -> dt.date:
    """The last day of the month that many months before that of ``snapshot``."""
    index = snapshot.year * 12 + snapshot.month - months
    return dt.date(index // 12, index % 12 + 1, 1) - dt.timedelta(days=1)


def habits(daily: DataFrame, cutoff: dt.date, until: dt.date | None = None) -> DataFrame:
    """Each customer's measures up to ``cutoff``, on a log scale, and ``churned``: no row after it up to ``until``.

    ``daily`` holds the rows per customer and day. Customers without a row up to the
    cut-off are left out.
    """
    age = F.datediff(F.lit(cutoff), "date_key")
    before = F.when(age >= 0, F.col("n"))
    counts = {"quiet_days": F.min(F.when(age >= 0, age)), "known_days": F.max(age), "transactions": F.sum(before),
              **{f"last_{n}": F.coalesce(F.sum(F.when(age < n, before)), F.lit(0)) for n in SPANS}}
    rows = daily.groupBy("client_id").agg(*(c.alias(name) for name, c in counts.items()),
                                          F.count_if((age < 0) & (F.col("date_key") <= F.lit(until))).alias("later"))
    return (rows.where("transactions > 0").withColumns({m: F.log1p(F.col(m).cast("double")) for m in MEASURES})
            .select("client_id", *MEASURES, (F.coalesce("later", F.lit(0)) == 0).cast("double").alias("churned")))


def _risk(known: DataFrame, asked: DataFrame, name: str, model_path: str | None = None) -> DataFrame:
    """Learn from ``known`` and score ``asked``: ``client_id`` and the risk; 0.5 where nothing could be learned."""
    if known.isEmpty():
        return asked.select("client_id", F.lit(0.5).alias(name))
    steps = [VectorAssembler(inputCols=list(MEASURES), outputCol="features"),
             LogisticRegression(featuresCol="features", labelCol="churned", regParam=0.001)]
    model = Pipeline(stages=steps).fit(known)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(asked).select("client_id", F.round(vector_to_array("probability")[1], 9).alias(name))


def customer_churn_risk(fact: DataFrame, customers: DataFrame, out: str, model_path: str, snapshot: dt.date = SNAPSHOT) -> DataFrame:
    """Churn risk of every customer of ``customers`` (the customer values), with a backtest.

    The result is written to ``out``; the backtest's area under the ROC curve is
    printed and stored beside it, and the model for the snapshot is saved.
    """
    spark = fact.sparkSession
    (fact.where(F.col("client_id").isNotNull() & (F.col("date_key") <= F.lit(snapshot))).groupBy("client_id", "date_key")
     .agg(F.count("*").alias("n")).write.mode("overwrite").parquet(f"{out}.days"))
    daily = spark.read.parquet(f"{out}.days")
    middle, early = (_month_ends_before(snapshot, n) for n in (MONTHS, 2 * MONTHS))
    outcome = habits(daily, middle, snapshot)
    risk = _risk(outcome, habits(daily, snapshot), "churn_risk", model_path)
    tested = _risk(habits(daily.where(F.col("date_key") <= F.lit(middle)), early, middle), outcome, "backtest_risk")
    (customers.select("client_id", "value_decile").join(risk, "client_id", "left").join(tested, "client_id", "left")
     .join(outcome.select("client_id", F.col("churned").cast("boolean").alias("backtest_churned")), "client_id", "left")
     .select("client_id", "value_decile", F.coalesce("churn_risk", F.lit(0.0)).alias("churn_risk"), "backtest_risk", "backtest_churned")
     .write.mode("overwrite").parquet(out))
    result = spark.read.parquet(out)
    judged = result.where("backtest_risk IS NOT NULL").select("backtest_risk", F.col("backtest_churned").cast("double").alias("churned"))
    if judged.select("churned").distinct().count() == 2:
        report_figure(spark, out, "backtest_auc", BinaryClassificationEvaluator(
            rawPredictionCol="backtest_risk", labelCol="churned", metricName="areaUnderROC").evaluate(judged))
    return result
