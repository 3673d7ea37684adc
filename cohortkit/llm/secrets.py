"""Find credentials in texts with regular expressions and a trigram index.

The index lists the texts that contain each trigram of the rules. For each rule
the lists are intersected as its Boolean query says, and the expression only runs on
texts that are left. Rules without mandatory trigrams run on all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.trigram_query import trigram_query


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if the given group has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats that issuers of keys publish.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
)
_SPAN = "array<struct<start:int,rule:int,end:int>>"


def _candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(key, rules): for each text the numbers of the indexed rules that it may match."""
    needs = [(r, s, a, t, len(grams)) for r, rule in enumerate(rules) for s, stretch in enumerate(trigram_query(rule.pattern))
             for a, grams in enumerate(stretch) for t in grams]
    trigrams = sorted({n[3] for n in needs})
    postings = texts.select("key", F.explode(F.array_compact(F.array(*[
        F.when(F.col("low").contains(t), t) for t in trigrams]))).alias("trigram")).distinct()
    wanted = texts.sparkSession.createDataFrame(needs, "rule int, stretch int, alternative int, trigram string, needed int")
    stretches = {r: len({n[1] for n in needs if n[0] == r}) for r in {n[0] for n in needs}}
    all_stretches = F.create_map(*[F.lit(x) for pair in stretches.items() for x in pair])
    return (postings.join(F.broadcast(wanted), "trigram")  # one row per trigram of a rule
            .groupBy("key", "rule", "stretch", "alternative", "needed").agg(F.count(F.lit(1)).alias("n")).where("n = needed")
            .groupBy("key", "rule").agg(F.count_distinct("stretch").alias("n")).where(F.col("n") == all_stretches[F.col("rule")])
            .groupBy("key").agg(F.collect_set("rule").alias("rules")))


def _spans(rule: Rule, number: int) -> Column:
    """Places of the rule's matches in the column ``text``, in characters."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("hit"),
                          F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        counts = x["hit"].isNotNull() & (F.length(x["value"]) >= rule.least)
        return F.struct(end.alias("at"), F.when(counts, F.concat(a["found"], span)).otherwise(a["found"]).alias("found"))

    return F.aggregate(pieces, start, step)["found"]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The credentials in every whole text.

    Returns one row per document: ``doc_id`` and ``found``, an array of (start, rule,
    end) in order, where ``rule`` is the place of the rule in ``rules`` and the end is
    exclusive. Matches of one rule don't overlap. A null or empty text has none.
    """
    given = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    candidates = _candidates(given.select("key", F.lower("text").alias("low")), rules)
    found = [F.when(F.array_contains("rules", F.lit(r)), _spans(rule, r)).otherwise(F.array().cast(_SPAN)) if trigram_query(rule.pattern)
             else F.when(F.col("text").rlike(rule.pattern), _spans(rule, r)).otherwise(F.array().cast(_SPAN))
             for r, rule in enumerate(rules)]
    return given.join(candidates, "key", "left").select(F.col("_id").alias(doc_id), F.sort_array(F.concat(*found)).alias("found"))


def spans_text(found: Column, rules: tuple[Rule, ...]) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.get(kinds, x["rule"]), x["start"], x["end"])), ",")
