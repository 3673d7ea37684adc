"""The filter audit against a loop over all orders and documents (texts and labels made up for the test)."""

from __future__ import annotations

import re
from itertools import permutations

from cohortkit.llm.filter_audit import audit_orders, count_failures, shapley_weights

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(docs):
    """The letters that each document fails, by the definitions in words."""
    out = []
    for i, _, text in docs:
        text = text or ""
        words = WORD.findall(text)
        own = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
               "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
               "E": i is not None and any(j is not None and j < i and (t or "") == text for j, _, t in docs)}
        out.append({f for f, bad in own.items() if bad})
    return out


def _audit(docs, good, toxic):
    out, fails, orders = {}, _fails(docs), list(permutations("ABCDE"))
    for part in {p or "" for _, p, _ in docs}:
        rows = [(i, own) for (i, p, _), own in zip(docs, fails, strict=True) if (p or "") == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                removed_in_all[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in own for _, own in rows) - len(gone), sum(own == {f} for _, own in rows),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for order in orders:
            for step, f in enumerate(order, 1):
                out[part, "".join(order), step].append(removed_in_all[f])
    return out


def test_audit_equals_running_every_order(spark):
    plain = " ".join(f"word{i}" for i in range(210))
    texts = [plain, plain, plain + " #", "Short", "", None, "same " * 250, "SAME " * 250, plain.upper(), "a|b", " \n\t ", "𝒳 A", "Short"]
    docs = [(k, ["en", "de", None, ""][k % 4], t) for k, t in enumerate(texts * 3)]
    docs += [(None, "en", plain), (None, "en", "Short"), (5, "en", None), (0, "de", plain), (0, "en", plain)]
    labels = [(k, None if k % 7 == 0 else k % 2, int(k % 3 == 0)) for k in range(0, 39, 2)] + [(2, 1, 1), (None, 1, 1), (999, 1, 1)]
    good, toxic = ({i for i, *marks in labels if marks[c] == 1 and i is not None} for c in (0, 1))
    given = spark.createDataFrame(docs, "doc_id long, lang string, text string").selectExpr("*", "1 AS id", "'x' AS content", "2 AS n")
    found = audit_orders(count_failures(given.repartition(5), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), "ABCDE")
    rows = found.collect()
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in rows} == _audit(docs, good, toxic) and len(rows) == 3 * 600


def test_empty_table_has_no_parts(spark):
    counts = count_failures(spark.createDataFrame([], "doc_id long, lang string, text string"),
                            spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert audit_orders(counts, "ABCDE").count() == 0


def test_weights_share_out_the_value_of_all():
    for n in (2, 3, 6):
        weights = shapley_weights(n)
        total = [sum(own[s] for own in weights) for s in range(1 << n)]
        assert total[:-1] == [0] * ((1 << n) - 1) and total[-1] > 0
