"""Traces refunds to the payments they take back.

Refunds of a card at a merchant are served in time order, and each takes the latest
payment before it that covers it and is still free. A refund prefers its own time to
anything earlier, so a long history can be cut into blocks of days: what matches
inside a block is final, and only refunds left open look at the payments that
earlier blocks left free. Busy cards are spread over tasks this way.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import work_root

PAIR = ["card_id", "merchant_id"]
MOVES = "struct<at:timestamp_ntz,id:long,cents:long>"
RESULT = pa.list_(pa.struct([("refund", pa.int64()), ("payment", pa.int64())]))


def served(moves: list[tuple], refunds_to_come: int = 0) -> tuple[list[tuple], list[int]]:
    """Serve the refunds among ``moves``: tuples of time, id and signed cents, in any order.

    Returns the id of each refund with that of its payment or None, and the
    payments left free that ``refunds_to_come`` later refunds could still take: a
    payment is out of reach once so many later ones are at least as large.
    """
    free: list[tuple] = []
    found = []
    for _, number, cents in sorted(set(moves)):
        if cents > 0:
            free.append((cents, number))
            continue
        at = next((i for i in range(len(free) - 1, -1, -1) if free[i][0] >= -cents), None)
        found.append((number, None if at is None else free.pop(at)[1]))
    reachable, larger = [], []  # the largest payments seen so far, from the end
    for cents, number in reversed(free if refunds_to_come else []):
        if len(larger) < refunds_to_come or cents > larger[0]:
            reachable.append(number)
            larger = sorted([*larger, cents])[-refunds_to_come:]
    return found, reachable


def _blocks_of_days(moves: DataFrame, block_rows: int) -> DataFrame:
    """Add ``block``: successive days of a card and merchant, of about ``block_rows`` rows together."""
    per_day = moves.groupBy(*PAIR, "day").agg(F.count("*").alias("n"))
    before = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row per day
    blocks = per_day.select(*PAIR, "day", F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / block_rows).alias("block"))
    return moves.join(blocks, [*PAIR, "day"])


def _matches(grouped: DataFrame) -> DataFrame:
    """One row per refund in ``moves`` with ``payment``, an id or NULL."""
    @F.arrow_udf("array<struct<refund:long,payment:long>>")
    def serve(groups: pa.Array) -> pa.Array:
        return pa.array([[{"refund": r, "payment": p} for r, p in served(_tuples(g))[0]] for g in groups], RESULT)
    return grouped.withColumn("found", F.explode(serve("moves"))).drop("moves").select("*", "found.*").drop("found")


def _tuples(group: pa.Scalar) -> list[tuple]:
    moves = group.values
    return list(zip(*(moves.field(name).to_pylist() for name in ("at", "id", "cents"))))


def match_refunds(transactions: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """One row per refund of the staged ``transactions``, with the payment it takes back.

    Repeated rows count once. Rows without a card or a merchant belong together,
    like those of any other.
    """
    work_root(transactions.sparkSession)
    rows = (transactions.where("amount <> 0")
            .select("transaction_id", *PAIR, "amount", "transaction_ts", F.to_date("transaction_ts").alias("day"))
            .withColumns({k: F.coalesce(k, F.lit(-1)) for k in PAIR}))
    refunds = rows.where("amount < 0").distinct()
    # Only cards and merchants with a refund matter.
    moves = _blocks_of_days(rows.join(refunds.select(*PAIR).distinct(), PAIR, "left_semi"), block_rows)
    move = F.struct(F.col("transaction_ts").alias("at"), F.col("transaction_id").alias("id"), (F.col("amount") * 100).cast("long").alias("cents"))
    grouped = moves.groupBy(*PAIR, "block").agg(F.collect_list(move).alias("moves"))
    first = _matches(grouped).checkpoint()

    # Refunds left open in a later block look at what the earlier blocks left free.
    open_refunds = first.where("payment IS NULL AND block > 0").select(*PAIR, F.col("refund").alias("id"))

    @F.arrow_udf("array<long>")
    def left_free(groups: pa.Array, to_come: pa.Array) -> pa.Array:
        return pa.array([served(_tuples(g), n)[1] for g, n in zip(groups, to_come.to_pylist())], pa.list_(pa.int64()))
    to_come = open_refunds.groupBy(*PAIR).agg(F.count("*").alias("to_come"))
    free = grouped.join(to_come, PAIR).select(*PAIR, F.explode(left_free("moves", "to_come")).alias("id"))
    again = (moves.withColumn("id", F.col("transaction_id")).join(free.union(open_refunds), [*PAIR, "id"], "left_semi")
             .groupBy(*PAIR).agg(F.collect_list(move).alias("moves")))
    matches = (first.where("payment IS NOT NULL OR block = 0").select("refund", "payment")
               .union(_matches(again).select("refund", "payment")))

    payments = rows.where("amount > 0").select(F.col("transaction_id").alias("payment"), F.col("amount").alias("payment_amount"),
                                               F.col("day").alias("paid")).join(matches.select("payment"), "payment", "left_semi").distinct()
    return (refunds.join(matches, refunds.transaction_id == matches.refund).join(payments, "payment", "left")
            .select("refund", *(F.nullif(k, F.lit(-1)).alias(k) for k in PAIR), F.col("amount").alias("refund_amount"),
                    F.col("payment").alias("payment_id"), "payment_amount", F.datediff("day", "paid").cast("long").alias("days_between"))
            .withColumnRenamed("refund", "refund_id"))
