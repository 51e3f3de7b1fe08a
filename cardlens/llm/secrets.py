"""Finds credentials in texts with a trigram index in front of the patterns.

From each rule's pattern follow trigrams that any match must contain, as a
Boolean query. The index maps trigrams to documents; a rule's pattern runs only
on the documents that its query leaves. Rules whose matches need no certain
trigram, such as runs of hexadecimal digits, run on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as patterns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings followed at once while a query is derived.
ALTERNATIVES = 48


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Patterns of common credential formats, by kind.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _strings(item) -> set[str] | None:
    """All strings that a part of a pattern matches, if they are few."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[3])
    if kind is op.BRANCH:
        parts = [_joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = _joined(value[2])
        return inner and (inner | {""} if value[0] == 0 else inner)
    return None


def _joined(items) -> set[str] | None:
    now = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(now) * len(more) > ALTERNATIVES:
            return None
        now = {a + b for a in now for b in more}
    return now


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What a match must contain: all clauses, of each any set, of that all trigrams."""
    runs, now = [], {""}
    for item in patterns.parse(pattern):
        more = _strings(item)
        if more is None or len(now) * len(more) > ALTERNATIVES:
            runs.append(now)
            now = more or {""}
        else:
            now = {a + b for a in now for b in more}
    clauses = []
    for run in [*runs, now]:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            clauses.append({s for s in sets if not any(other < s for other in sets)})
    return clauses


def trigram_index(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Postings of the trigrams that the rules ask for: ``trigram``, ``key``."""
    wanted = sorted({t for r in rules for clause in trigram_query(r.pattern) for s in clause for t in s})
    low = F.lower("text")
    held = F.array_compact(F.array(*(F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in wanted)))
    return texts.select("key", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Intersect postings: ``key`` and the ``kinds`` of rules whose query it meets."""
    def holds(trigrams: frozenset[str]) -> Column:
        wanted = F.array(*map(F.lit, sorted(trigrams)))
        return F.size(F.array_intersect("held", wanted)) == len(trigrams)

    def meets(rule: Rule) -> Column:
        clauses = (reduce(Column.__or__, map(holds, sorted(clause, key=sorted))) for clause in trigram_query(rule.pattern))
        return reduce(Column.__and__, clauses)
    kinds = F.array_compact(F.array(*(F.when(meets(r), F.lit(r.kind)) for r in rules if trigram_query(r.pattern))))
    return (index.groupBy("key").agg(F.collect_set("trigram").alias("held"))
            .select("key", kinds.alias("kinds")).where(F.size("kinds") > 0))


def _spans(rule: Rule, order: int) -> Column:
    """Where a rule matches, from the lengths of the matches and the text between."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.regexp_extract_all("text", pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"),
                         F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"))
    kind = "array<struct<start:int,order:int,end:int,kind:string,kept:boolean>>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"),
                        F.coalesce(F.length(x["part"]) >= rule.least, F.lit(False)).alias("kept"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(kind).alias("spans"))
    walked = F.aggregate(found, empty, step, lambda state: F.filter(state["spans"], lambda s: s["kept"]))
    return F.when(F.col("text").rlike(rule.pattern), walked).otherwise(F.array().cast(kind))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """List the secrets in every text.

    Returns one row per input row: the id and ``spans``, an array of ``start``,
    ``end`` (in characters, the end not included) and ``kind``, by start and then
    by the order of the rules. Matches of one rule don't overlap; those of
    different rules may. A null text counts as an empty one.
    """
    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    kinds = candidates(trigram_index(texts, rules), rules)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,kept:boolean>>")
    found = [F.when(F.array_contains("kinds", r.kind), _spans(r, i)).otherwise(none) if trigram_query(r.pattern)
             else _spans(r, i) for i, r in enumerate(rules)]
    spans = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return texts.join(kinds, "key", "left").select(F.col("id").alias(id_col), spans.alias("spans"))
