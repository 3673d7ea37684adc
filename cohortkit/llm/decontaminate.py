"""Find passages of benchmark items in documents, even where words were replaced.

Spaced seeds are masks over a few consecutive words: words under a 0 are
ignored, so a replaced word there doesn't hide the passage. The hashes of all
positions in the documents are joined with those of the items. Around each hit
the document and the item are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import DOC, ROW, WorkTables, stored, with_row_keys

#: Wherever 2 of 13 words are replaced, one of these masks fits between them somewhere.
MASKS = ("111001011", "101110011")
#: The same for items of 10 to 12 words, which leave less room.
SHORT_MASKS = ("11101001", "11010011", "10011101")
WINDOW, SHORTEST, MOST_REPLACED = 13, 10, 2
#: Hash tables of up to so many seeds (16 bytes each) are sent to every executor; larger ones are joined by shuffling.
BROADCAST_SEEDS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def _seeds(rows: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """(key, at, seed) for each mask, all of one length, at each position of the column ``words``."""
    span = len(masks[0])
    at = rows.where(F.size("words") >= span).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - span)))
    hashes = [F.xxhash64(F.lit(int(mask, 2)), *[F.get("words", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"])
              for mask in masks]
    return at.select(key, "at", F.explode(F.array(*hashes)).alias("seed"))


def _overlaps(rows: DataFrame, items: DataFrame, replaced: int, item_id: str, text: str, work: WorkTables) -> DataFrame:
    """The key and id of each of ``rows`` (ROW, id, text) with each ``item`` it overlaps, ``shift`` and ``n`` equal words."""
    if replaced > MOST_REPLACED:
        raise ValueError(f"masks are laid out for at most {MOST_REPLACED} replaced words")
    tests = with_row_keys(items.select(F.col(item_id).alias("item"), words_of(F.col(text)).alias("words"))
                          .where(F.size("words") >= SHORTEST)).select(F.col(ROW).alias("item_row"), f"{DOC}.*")
    short = tests.where(F.size("words") < WINDOW)
    corpus = rows.select(ROW, words_of(F.col("text")).alias("words"))
    seeds = work.stored(_seeds(tests.where(F.size("words") >= WINDOW), "item_row", MASKS).unionByName(_seeds(short, "item_row", SHORT_MASKS))
                   .withColumnRenamed("at", "item_at"), "seeds")
    small = seeds.count() <= BROADCAST_SEEDS
    sent = F.broadcast if small else lambda table: table
    places_of = _seeds(corpus, ROW, MASKS)
    if not short.isEmpty():
        places_of = places_of.unionByName(_seeds(corpus, ROW, SHORT_MASKS))
    found = places_of.join(sent(seeds.select("seed").distinct()), "seed", "left_semi")
    places = work.stored(found.join(sent(seeds), "seed").select(ROW, "item_row", (F.col("at") - F.col("item_at")).alias("shift")).distinct(),
                    "places")

    agree = F.transform(F.sequence(F.lit(0), F.size("item_words") - 1),
                        lambda i: F.coalesce((F.get("words", F.col("shift") + i) == F.get("item_words", i)).cast("int"), F.lit(0)))
    width = F.least(F.lit(WINDOW), F.size("agree"))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("agree") - width + 1),
        lambda i: F.aggregate(F.slice("agree", i, width), F.lit(0), lambda total, x: total + x)))
    # Only texts with a seed in common are moved, and split into words after that.
    compared = (rows.join(places, ROW, "left_semi").withColumn("words", words_of(F.col("text"))).join(places, ROW)
                .join(sent(tests.withColumnRenamed("words", "item_words")), "item_row")
                .withColumn("agree", agree).where(best >= width - replaced))
    equal = F.aggregate("agree", F.lit(0), lambda total, x: total + x)
    return compared.select(ROW, "id", "item", "shift", equal.alias("n"))


def find_passages(docs: DataFrame, items: DataFrame, replaced: int = 2, doc_id: str = "doc_id", item_id: str = "item_id",
                  text: str = "text") -> DataFrame:
    """Overlaps of documents with benchmark items.

    A document overlaps an item where 13 consecutive words agree but for at most
    ``replaced`` of them, 2 at most; an item of 10 to 12 words has to occur whole, with as
    many replaced. Shorter items and null texts overlap nothing. Returns one row per pair: the two
    ids, ``doc_word`` (where the item's first word would be in the document) and ``n_equal``
    (words of the item that agree there), for the place where most agree. Rows that repeat an id
    count once, and so do all documents without an id, which are reported under a null id.
    """
    with WorkTables(docs.sparkSession) as work:
        rows = with_row_keys(docs).select(ROW, F.col(DOC)[doc_id].alias("id"), F.col(DOC)[text].alias("text"))
        best = _overlaps(rows, items, replaced, item_id, text, work).groupBy("id", "item").agg(F.max(F.struct("n", "shift")).alias("top"))
        return stored(best.select(F.col("id").alias(doc_id), F.col("item").alias(item_id), F.col("top.shift").alias("doc_word"),
                                  F.col("top.n").alias("n_equal")), "overlaps")


def without_passages(docs: DataFrame, items: DataFrame, replaced: int = 2, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The documents that overlap no benchmark item, as ``find_passages`` defines it; each row is judged by its own text."""
    rows = with_row_keys(docs)
    with WorkTables(docs.sparkSession) as work:
        texts = rows.select(ROW, F.lit(None).alias("id"), F.col(DOC)[text].alias("text"))
        hits = stored(_overlaps(texts, items, replaced, item_id, text, work).select(ROW).distinct(), "hits")
    return rows.join(hits, ROW, "left_anti").select(f"{DOC}.*")
