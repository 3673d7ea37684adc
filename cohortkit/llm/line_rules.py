"""Quality rules on words, symbols, repeats, and lines shared by many documents of a host.

Lines are normalised and hashed. A line that occurs in too many documents
of a host is boilerplate; it is taken out, and a document of which too little is left
is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import stored

SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
#: Most texts whose shared lines are sent to every executor.
SENT_TEXTS = 300_000


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: the words inside 3-word windows that occur twice or more among the column ``words``."""
    word = lambda i: F.get("words", i)
    hashed = docs.withColumn("windows", F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))))
    # Only texts with a repeated window need their windows sorted, which brings equal ones together.
    ordered = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    near = lambda k: F.get("ordered", k)["h"]
    twice = ordered.withColumn("twice", F.sort_array(F.transform(
        F.filter("ordered", lambda x, k: F.coalesce(near(k - 1) == x["h"], F.lit(False)) | F.coalesce(near(k + 1) == x["h"], F.lit(False))),
        lambda x: x["i"])))
    covered = F.aggregate("twice", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")))["n"]
    return twice.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("windows", "ordered", "twice")


def _alike(line: Column) -> Column:
    """A hash of a line in lower case, with digits and white space made alike."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.trim(F.lower(line)), SPACE, " "), "[0-9]+", "0"))


def _shared_lines(given: DataFrame, least_docs: int) -> DataFrame:
    """The lines (``shared``) of each text of a host that at least ``least_docs`` documents of the host have."""
    texts = stored(given.select("host", "content", F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)), _alike)).alias("lines"))
        .groupBy("host", "content").agg(F.any_value("lines").alias("lines"), F.count(F.lit(1)).alias("docs")), "text_lines")
    lines = texts.select("host", "content", "docs", F.explode("lines").alias("line"))
    common = lines.groupBy("host", "line").agg(F.sum("docs").alias("seen")).where(F.col("seen") >= least_docs).select("host", "line")
    return lines.join(common, ["host", "line"]).groupBy("host", "content").agg(F.collect_list("line").alias("shared"))


def judge_documents(docs: DataFrame, least_docs: int = 20, least_left: float = 0.3,
                    doc_id: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """Word, symbol and repeat counts of every whole text, and whether the document is kept.

    Lines are compared in lower case with digits and white space made alike. A line is
    taken out of the text if it occurs in at least ``least_docs`` documents of its host,
    however large the host is. Every row is a document, so a page that a host
    holds so many copies of is rejected with all of them; remove copies first to keep one. A document is kept if it passes the base rules and
    at least ``least_left`` of its words are left.

    The base rules reject fewer than 50 words and more than half of the words in
    repeated 3-word windows. A null text has no words; a null host is a host of its own.
    Returns one row per document, with the text that is left in ``text_left``.
    """
    given = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(F.col(host).isNull(), F.col(host)).alias("host"),
                        F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "content", F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text")))
    shared = stored(_shared_lines(given, least_docs), "shared_lines")
    # Texts aren't moved to meet a few lists of lines.
    few = shared.limit(SENT_TEXTS + 1).count() <= SENT_TEXTS
    met = given.join(F.broadcast(shared) if few else shared, ["host", "content"], "left")
    left = F.when(F.col("shared").isNull(), F.col("text")).otherwise(F.array_join(
        F.filter(F.split("text", "\n"), lambda x: ~x.rlike(WORD) | ~F.array_contains("shared", _alike(x))), "\n"))
    split = met.withColumn("text_left", left).withColumn("words", F.array_remove(F.split("text", SPACE), "")).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)))
    counted = _repeated_words(split).select(
        "_id", "text_left", F.size("words").cast("bigint").alias("n_words"), F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"), "n_repeat_words",
        F.when(F.col("shared").isNull(), F.size("words")).otherwise(F.size(F.array_remove(F.split("text_left", SPACE), "")))
        .cast("bigint").alias("n_words_left"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        F.col("_id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("n_words_left") >= least_left * F.col("n_words"))).alias("kept"), "n_words_left", "text_left")
