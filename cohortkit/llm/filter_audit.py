"""What each quality filter removes, in every order in which the filters can run.

A document fails some of the filters. The number of documents by part and set of
failed filters is all that an audit needs: a coalition of filters removes the documents that fail
any of them, and what a filter removes at its place in an order is the difference of
two coalitions. A filter's Shapley value, its fair share of the total, is the
solution of a least-squares problem over all coalitions; it is solved in rationals, so
the shares of whole documents come out exact.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: Filters of one document's text, by letter; ``REPEATED`` compares documents.
TEXT_FILTERS, REPEATED = "ABCD", "E"
COUNTS = ("n", "good", "toxic")


def shapley_weights(n: int) -> list[list[int]]:
    """The factor of each coalition's value in each player's Shapley value, times n factorial.

    Minimizes the squared differences between the coalitions' values and the sums of their players' shares,
    weighted by the Shapley kernel, with all shares adding up to the value of all players. Players are bits of
    the coalition's number.
    """
    everyone = (1 << n) - 1
    weight = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, everyone)}
    holds = lambda s, i: s >> i & 1
    # Normal equations with a multiplier for the total; the right-hand sides are the coalitions.
    rows = [[sum((w for s, w in weight.items() if holds(s, i) and holds(s, j)), Fraction(0)) for j in range(n)] + [Fraction(1)]
            + [weight.get(s, Fraction(0)) * holds(s, i) for s in range(everyone + 1)] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(int(s == everyone)) for s in range(everyone + 1)])
    for c in range(n + 1):
        at = next(r for r in range(c, n + 1) if rows[r][c])
        rows[c], rows[at] = rows[at], rows[c]
        rows[c] = [x / rows[c][c] for x in rows[c]]
        for r in range(n + 1):
            if r != c and rows[r][c]:
                rows[r] = [x - rows[r][c] * y for x, y in zip(rows[r], rows[c], strict=True)]
    shares = [[x * factorial(n) for x in rows[i][n + 1:]] for i in range(n)]
    return [[int(x) for x in own] for own in shares]


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """What every filter does at each step of every order of ``filters``, one letter each.

    ``counts`` has the columns part, failed (bit i is set if filter i rejects), n (documents), good and toxic (those
    of them labelled so); rows may repeat. Returns for each part, filter_order and step the documents kept after the
    step, removed by it, redundant (rejected by the filter but removed before), failing only this filter
    (unique_fails), good_lost and toxic_lost among those removed, and shapley: the documents that the filter removes,
    summed over all orders.
    """
    size = len(filters)
    everyone = (1 << size) - 1
    # The documents that each coalition removes; the first entry, of no filter, is 0.
    removes = lambda c: F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(c)).otherwise(0)) for s in range(everyone + 1)])
    tables = counts.groupBy("part").agg(F.sum("n").alias("all"), *[removes(c).alias(c) for c in COUNTS])
    weights = shapley_weights(size)
    shares = F.array(*[sum((F.get("n", F.lit(s)) * w for s, w in enumerate(own) if w), F.lit(0)) for own in weights])
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = (tables.withColumn("shares", shares).withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(size)))))
    place = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    before = sum((F.when(F.contains(earlier, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    own = F.element_at(F.array(*[F.lit(1 << i) for i in range(size)]), F.col("place") + 1)
    steps = steps.withColumn("place", place).withColumn("before", before).withColumn("own", own).withColumn("after", F.col("before") + F.col("own"))
    gone = lambda c: F.get(c, F.col("after")) - F.get(c, F.col("before"))
    return steps.select(
        "part", "filter_order", "step", (F.col("all") - F.get("n", F.col("after"))).alias("kept"), gone("n").alias("removed"),
        (F.get("n", F.col("own")) - gone("n")).alias("redundant"),
        (F.get("n", F.lit(everyone)) - F.get("n", everyone - F.col("own"))).alias("unique_fails"),
        gone("good").alias("good_lost"), gone("toxic").alias("toxic_lost"), F.get("shares", F.col("place")).alias("shapley"))


def _failed_text_filters(text: Column, words: Column) -> Column:
    """Bits of the filters that a text fails.

    A: fewer than 200 words. B: fewer than half of its words are distinct. C: more than 3 percent capital letters.
    D: it holds a symbol of markup or code.
    """
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             100 * capitals > 3 * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", part: str = "lang", text: str = "text") -> DataFrame:
    """Documents by part and failed filters, as ``audit_orders`` takes them.

    The filters A to D judge a text; E rejects a document if an equal text has a smaller id. A null text counts
    as empty and a null part as an empty string. A document without an id is never repeated and has no labels, nor does it make others
    repeated. Rows that repeat a document's id count each, and none of them repeats another. A document is good or toxic if
    any row of ``labels`` (doc_id, quality, toxic) says 1.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    judged = (docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), whole.alias("text"))
              .withColumn("words", F.array_remove(F.split("text", SPACE), ""))
              .select("id", "part", F.unhex(F.sha2("text", 256)).alias("content"), _failed_text_filters(F.col("text"), F.col("words")).alias("failed")))
    marks = labels.groupBy(F.col(doc_id).alias("id")).agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    marked = judged.join(marks, "id", "left").select("id", "part", "content", "failed", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS[1:]])

    # The copies of a text are summed before they meet, so a text with very many copies is as quick as others.
    sums = lambda: [F.sum(c).alias(c) for c in COUNTS]
    rows = marked.groupBy("id", "content", "part", "failed").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in COUNTS[1:]])
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", *COUNTS))).alias("first")
    none = F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("no_id")
    texts = (rows.groupBy("content", "part", "failed").agg(*sums(), first, none).groupBy("content", "failed")
             .agg(F.min("first.id").alias("least"), F.collect_list(F.struct("part", *COUNTS, "first", "no_id")).alias("parts"))
             .select("failed", "least", F.inline("parts")))
    leads = F.col("first.id") == F.col("least")
    kept = {c: F.when(leads, F.col(f"first.{c}")).otherwise(0) + (F.col("no_id") if c == "n" else 0) for c in COUNTS}
    repeated = 1 << len(TEXT_FILTERS)
    split = F.array(F.struct("failed", *[F.coalesce(kept[c], F.lit(0)).alias(c) for c in COUNTS]),
                    F.struct((F.col("failed") + repeated).alias("failed"), *[(F.col(c) - F.coalesce(kept[c], F.lit(0))).alias(c) for c in COUNTS]))
    return texts.select("part", F.inline(split)).groupBy("part", "failed").agg(*sums())
