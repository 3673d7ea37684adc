"""Training-data jobs over a data folder with the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import (
    additive_model,
    decontaminate,
    filter_audit,
    jaccard_groups,
    line_rules,
    secrets,
    source_mix,
    spelling,
    token_lengths,
    token_shards,
    toxicity,
    url_filter,
    vector_search,
)
from cohortkit.llm.storage import DOC, ROW, new_folder, stored, with_row_keys

#: Predicted in this order: text that is broken or spam first, then abuse.
TOXICITY_CATEGORIES = ["low_quality", "toxic"]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _toxicity_scores(spark: SparkSession, docs: DataFrame, data_dir: str, text: str = "text") -> DataFrame:
    labels = _read(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.train_chain(_read(spark, data_dir, "documents"), labels, TOXICITY_CATEGORIES)
    return toxicity.score_documents(docs, chain, TOXICITY_CATEGORIES, text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, and whether it is rejected for it.

    Columns: doc_id, toxic_score, toxic (score of at least 0.5), low_quality_score.
    """
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return _toxicity_scores(spark, docs, data_dir).select(
        "doc_id", F.col("p_toxic").alias("toxic_score"), (F.col("p_toxic") >= 0.5).alias("toxic"),
        F.col("p_low_quality").alias("low_quality_score"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count and the smallest id among the documents it is similar to, directly or through others."""
    return jaccard_groups.similar_documents(_read(spark, data_dir, "documents"))


def _vocabulary(path: str | None = None) -> str:
    """The content of the tokenizer's file, read where the job starts and sent to the executors."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _token_store(spark: SparkSession, docs: DataFrame) -> DataFrame:
    folder = new_folder(spark, "token_store")
    token_shards.write_store(docs, folder, _vocabulary())
    read = token_shards.read_documents(spark, folder, docs.select("doc_id").distinct())
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and read them back by key: place, length and checksum of each document's ids."""
    return _token_store(spark, _read(spark, data_dir, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that has seen no label of the held-out third."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = additive_model.train_quality(docs, _read(spark, data_dir, "labels").where(~held_out))
    return additive_model.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the three base kinds, and the places of all kinds."""
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    found = secrets.find_secrets(_read(spark, data_dir, "documents"), rules)
    count = lambda k: F.size(F.filter("found", lambda x: x["rule"] == k)).cast("bigint")
    base = F.filter("found", lambda x: x["rule"] < len(secrets.BASE_RULES))
    return found.select("doc_id", *[count(k).alias(f"n_{r.kind}") for k, r in enumerate(secrets.BASE_RULES)],
                        F.sha2(secrets.spans_text(base, rules), 256).alias("base_sha256"), secrets.spans_text(F.col("found"), rules).alias("spans"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats of every document, and whether it is kept once shared lines are removed."""
    return line_rules.judge_documents(_read(spark, data_dir, "documents")).drop("text_left")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains a passage of."""
    return decontaminate.find_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


#: Hosts and paths that are blocked or allowed whatever the list of addresses says.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def judge_pages(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """The verdict on each page's address by the standing rules and a list of blocked addresses."""
    return url_filter.judge_urls(pages, URL_RULES, listed)


def token_lengths_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that each context limit keeps."""
    docs = _read(spark, data_dir, "documents")
    return token_lengths.length_report(token_lengths.encoded_lengths(docs, _vocabulary()))


#: Weights that the sources take in turn, in the order of their names.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in a mix of one and a half times the corpus."""
    return source_mix.mix_sources(_read(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes at every step of all their orders, for every language."""
    counts = filter_audit.count_failures(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    return filter_audit.audit_orders(counts, filter_audit.TEXT_FILTERS + filter_audit.REPEATED)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_vectors(vector_search.index_vectors(_read(spark, data_dir, "embeddings")), F.col("id") % 20 == 0)


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual spelling of every word that the documents hold, some of them with letters left out."""
    return spelling.group_variants(spelling.count_words(spelling.altered_runs(_read(spark, data_dir, "documents"))))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that aren't predicted to be toxic."""
    # Numbered names keep the scores apart from columns that are already named like them.
    plain = docs.toDF(*[f"c{k}" for k in range(len(docs.columns))])
    scored = _toxicity_scores(spark, plain, data_dir, text=f"c{docs.columns.index('text')}")
    return scored.where("p_toxic < 0.5").select(*plain.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar ones.

    Rows are compared by their texts, also where they repeat an id or have none; an id goes before none.
    Documents without words are similar to nothing.
    """
    rows = with_row_keys(docs)
    texts = rows.select(ROW, F.col(DOC)["doc_id"].alias("id"), F.col(DOC)["text"].alias("text"))
    groups = jaccard_groups.similar_documents(texts, doc_id=ROW).select(ROW, "component_id")
    ranked = texts.select(ROW, "id").join(groups, ROW).withColumn("rank", F.struct(F.col("id").isNull().alias("no_id"), "id", ROW))
    first = ranked.groupBy("component_id").agg(F.min("rank").alias("first"))
    others = stored(groups.join(first, "component_id").where(F.col(ROW) != F.col(f"first.{ROW}")).select(ROW), "copies")
    return rows.join(others, ROW, "left_anti").select(f"{DOC}.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no passage of a benchmark item."""
    return decontaminate.without_passages(docs, _read(spark, data_dir, "benchmark"))


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    # Numbered names keep the plan's columns apart from those that are already named like them.
    names = {c: f"c{k}" for k, c in enumerate(docs.columns)}
    rows = with_row_keys(docs).select(ROW, *[F.col(DOC)[c].alias(name) for c, name in names.items()])
    plan = source_mix.mix_sources(rows, SOURCE_WEIGHTS, doc_id=names["doc_id"], source=names["source"], text=names["text"], row_key=ROW)
    return source_mix.take_words(rows, plan, doc_id=ROW, text=names["text"]).select(*names.values()).toDF(*docs.columns)


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token ids in binary shards: place, length and checksum of each, read back by key."""
    return _token_store(spark, docs)
