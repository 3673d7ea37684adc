"""The document operators against plain brute-force versions, on odd rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm import decontaminate, jaccard_groups, jobs, line_rules, secrets, source_mix, token_lengths, token_shards, url_filter
from cohortkit.llm.components import components
from cohortkit.llm.perfect_hash import PerfectHash
from cohortkit.llm.piece_encoder import PieceEncoder, _Spans
from cohortkit.llm.storage import WorkTables, new_folder
from cohortkit.llm.trigram_query import trigram_query
from cohortkit.llm.url_filter import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHAPE = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, words string"


def _rows() -> list[tuple]:
    """Made-up documents: nulls, empty and long texts, copies and near copies, made-up credentials."""
    rng = random.Random(3)
    pool = ["".join(rng.choice("abcdefghilmnorst") for _ in range(rng.randint(1, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(pool) for _ in range(n))
    base = text(200).split()
    texts = [None, "", " \n\t ", "one", "One two", "one TWO", "a b c d e", "été 日本 \U0001f389 x y", "w " * 400, text(30_000)]
    for _ in range(60):  # near copies at all distances
        own = list(base)
        for _ in range(rng.randint(0, 12)):
            own[rng.randrange(len(own))] = rng.choice(pool)
        texts.append(" ".join(own))
    texts += [text(rng.randint(3, 90)).replace(" t", "\nt") for _ in range(80)]
    texts += ["token=token=abcdef secret: secret: abcdefgh api-key='x.y/z+1=='", "Password = \"abc\" passwd:abcde token:token:abcdefgh",
              "AKIA" + "A" * 16 + " AKIAKIA" + "B" * 11 + " xAKIA" + "9" * 15, "token=" + "0123456789abcdef" * 2 + " " + "f" * 23 + " " + "a" * 24 + "G",
              "\U0001f389 secret=hunter22 é API_KEY:\"qwertyuiop\"", "ghp_" + "a1" * 18, "same line here\nsame line here\n\nother\nsame line here"]
    texts += texts[20:26]
    return [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", i, 1, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SHAPE).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_encoder_gives_the_ids_of_whole_texts(vocabulary, rows):
    rng, parts = random.Random(1), [" ", " ", "\n", "\t", "\x85", "\x1c", "a", "b.", "c,", "'s", "1", "é", "!", "<|endoftext|>", "​", "日", ".", ","]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000)] + [r[1] for r in rows]
    whole = Tokenizer.from_str(vocabulary)
    for text, ids in zip(texts, PieceEncoder(vocabulary).encode(texts), strict=True):
        assert ids.tolist() == (whole.encode(text, add_special_tokens=False).ids if text else [])


def test_perfect_hash_numbers_all_keys():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 5000):
        low, high = rng.integers(0, 1 << 63, n, dtype=np.uint64), rng.integers(0, 1 << 63, n, dtype=np.uint64)
        assert sorted(PerfectHash.build(low, high).slots(low, high)) == list(range(n))


def test_token_store_round_trip(spark, docs, rows, vocabulary):
    again = docs.where("doc_id in (5, 9, 20)").withColumn("text", F.concat("text", F.lit(" more")))
    nobody = docs.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long"))
    folder = new_folder(spark, "store")
    token_shards.write_store(docs.unionByName(again).unionByName(nobody), folder, vocabulary)
    asked = docs.select("doc_id").union(spark.range(5000, 5050).toDF("doc_id")).union(nobody.select("doc_id")).distinct()
    got = sorted(token_shards.read_documents(spark, folder, asked).collect(), key=lambda r: r["start"])
    whole = Tokenizer.from_str(vocabulary)
    ids_of = lambda t: [*(whole.encode(t, add_special_tokens=False).ids if t else []), 0]
    want = Counter((r[0], tuple(ids_of(r[1]))) for r in rows)
    want += Counter((i, tuple(ids_of(f"{rows[i][1]} more"))) for i in (5, 9, 20)) + Counter([(None, tuple(ids_of(rows[7][1])))])
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got) == want
    assert [r["start"] for r in got] == np.cumsum([0, *[len(r["ids"]) // 4 for r in got[:-1]]]).tolist()
    keys = [r["doc_id"] for r in got]
    assert keys[0] is None and keys[1:] == sorted(keys[1:])


def test_token_store_with_a_third_of_rows_without_an_id(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(token_shards, "READ_BYTES", 500)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(None if i % 3 == 0 else 9 if i % 3 == 1 else i, f"text {i}") for i in range(900)]
    folder = new_folder(spark, "store")
    token_shards.write_store(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), folder, vocabulary)
    keys = spark.createDataFrame([(None,), (9,), (2,), (3,)], "doc_id long")
    whole = Tokenizer.from_str(vocabulary)
    got = Counter((r["doc_id"], whole.decode(np.frombuffer(r["ids"], "<u4")[:-1].tolist())) for r in token_shards.read_documents(spark, folder, keys).collect())
    assert got == Counter(r for r in rows if r[0] in (None, 9, 2))
    # The documents of one key were encoded by several tasks.
    assert token_shards.find_keys(spark, folder, keys).groupBy("key").count().where("count > 1").count() == 2
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_token_store_of_no_documents(spark, empty, vocabulary):
    folder = new_folder(spark, "store")
    token_shards.write_store(empty, folder, vocabulary)
    assert token_shards.read_documents(spark, folder, spark.range(3).toDF("doc_id")).count() == 0


def test_length_report(spark, docs, rows, empty, vocabulary):
    whole = Tokenizer.from_str(vocabulary)
    lengths = [len(whole.encode(r[1], add_special_tokens=False).ids) if r[1] else 0 for r in rows]
    got = token_lengths.length_report(token_lengths.encoded_lengths(docs, vocabulary)).collect()
    assert {r["n_tokens"]: r["n_docs"] for r in got} == Counter(lengths)
    for r in got:
        limit = r["n_tokens"]
        assert r["tokens_truncated"] == sum(min(n, limit) for n in lengths) and r["tokens_total"] == sum(lengths)
        assert r["docs_over"] == sum(n > limit for n in lengths) and r["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert token_lengths.length_report(token_lengths.encoded_lengths(empty, vocabulary)).count() == 0


def _components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets, root = {}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
        for j in list(sets)[:-1]:
            n = len(sets[i] & sets[j])
            if n and 100 * n >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_table_of_piece_ids_is_compact():
    table = _Spans()
    for k in range(50):
        table.add(np.arange(1000) + k, np.ones(1000, np.int64))
    assert sum(x.nbytes for x in (table.starts, table.sizes, table.values)) <= 24 * 50_000
    ids, sizes = table.of(np.array([49_999, 0, 1001]))
    assert ids.tolist() == [1048, 0, 2] and sizes.tolist() == [1, 1, 1]


def test_similar_documents(docs, rows, empty):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_groups.similar_documents(docs).collect()}
    assert got == _components({r[0]: r[1] for r in rows})
    assert jaccard_groups.similar_documents(empty).count() == 0


def test_similar_documents_with_split_groups(docs, rows, monkeypatch):
    monkeypatch.setattr(jaccard_groups, "PART_SIZE", 4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_groups.similar_documents(docs).collect()}
    assert got == _components({r[0]: r[1] for r in rows})


def test_groups_without_a_similar_member_stay_closed(spark, scratch):
    tokens = {"a": range(0, 10), "b": range(5, 15), "near": range(4, 14), "far": range(12, 22), "halves": [*range(0, 3), *range(12, 19)]}
    sets = spark.createDataFrame([(k, bytearray(np.array(v, np.uint64).tobytes())) for k, v in tokens.items()], "id string, tokens binary")
    place = lambda ids: spark.createDataFrame([("a", 0, 0, i) for i in ids], "grp string, m_part long, q_part long, id string")
    with WorkTables(spark) as work:
        asked = lambda *ids: [r["id"] for r in jaccard_groups._qualifying(place("ab"), place(ids), sets, 80, work).collect()]
        assert asked("near", "far", "halves") == ["near"] and asked("far") == []


def test_texts_stay_in_their_tasks_until_they_are_shingles(spark):
    docs = spark.range(3000).selectExpr("id as _id", "encode(concat('text ', id), 'utf-8') as _text")
    found = jaccard_groups._tokens(docs, spark.range(0, 3000, 30))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    ids = {r["id"] for r in found.select("id").collect()}
    assert ids >= set(range(0, 3000, 30)) and len(ids) < 600


def test_one_row_of_each_group_of_copies_stays(spark):
    text = lambda k: " ".join(f"t{k}w{i}" for i in range(30))
    rows = [(5, text(0)), (5, text(0)), (None, text(0)), (None, text(1)), (None, text(1)), (7, text(2)), (7, text(3)), (2, text(3)), (None, text(4))]
    got = jobs.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(5, text(0)), (None, text(1)), (7, text(2)), (2, text(3)), (None, text(4))], key=str)


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(200, i) for i in range(100, 150)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long"), WorkTables(spark)).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in [*range(100, 150), 200]}


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]+") == [[["aki", "kia"]]]
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("(?i:ab_?cd)x+(foo|bars)") == [[["_cd", "ab_", "b_c"], ["abc", "bcd"]], [["ars", "bar"], ["foo"]]]


def test_secrets(spark, docs, rows, empty):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = [r.kind for r in secrets.BASE_RULES]
    want = {}
    for i, text, *_ in rows:
        t = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        want[i] = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(spans))
    found = secrets.find_secrets(docs, secrets.BASE_RULES)
    got = {r["doc_id"]: r["s"] for r in found.select("doc_id", secrets.spans_text(F.col("found"), secrets.BASE_RULES).alias("s")).collect()}
    assert got == want and sum(map(bool, want.values())) >= 5
    more = secrets.find_secrets(docs).select(F.explode("found.rule").alias("r")).where("r = 4").count()
    assert more == 1 and secrets.find_secrets(empty).count() == 0


def test_line_rules(docs, rows, empty):
    got = {r["doc_id"]: r for r in line_rules.judge_documents(docs).collect()}
    for i, text, *_ in rows:
        t, w = text or "", WORD.findall(text or "")
        windows = defaultdict(list)
        for k in range(len(w) - 2):
            windows[tuple(w[k:k + 3])].append(k)
        inside = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(3)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(inside))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(w) < 50 or 2 * len(inside) > len(w)) and r["kept"] == (not r["base_failed"])
    assert len(got) == len(rows) and line_rules.judge_documents(empty).count() == 0


def test_lines_shared_by_a_host_are_removed(spark):
    words = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    banner = " ".join(f"cookie{k}" for k in range(60))
    rows = [(i, f"{banner}\n{words('abcdefghijklmnopqrstuvwxyz'[i % 26] * (i // 26 + 1), 10 if i < 25 else 200)}", "h") for i in range(50)]
    rows += [(i, banner, "elsewhere") for i in range(50, 60)]
    got = {r["doc_id"]: r["kept"] for r in line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: i >= 25 for i in range(60)}


def test_shared_lines_are_removed_from_hosts_of_any_size(spark):
    banner = " ".join(f"cookie{k}" for k in range(60))
    rows = [(i, f"{banner}\nown{chr(97 + i)}", host) for host in ("small", "hot") for i in range(25)]
    rows += [(100 + i, f"text {i}", "hot") for i in range(3000)]
    got = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("doc_id < 100").collect()
    assert [(r["n_words_left"], r["kept"]) for r in got] == [(1, False)] * 50


def test_text_is_left_without_shared_lines(spark):
    rows = [(i, f"Page {i} of   9\nown{i}x text\n\nAll rights reserved\nend{chr(97 + i)}", "h") for i in range(20)] + [(20, None, "h")]
    got = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("doc_id % 10 = 0").collect()
    left = {r["doc_id"]: (r["text_left"], r["n_words_left"]) for r in got}
    # Digits count as alike, so the second line is shared as well.
    assert left == {0: ("\nenda", 1), 10: ("\nendk", 1), 20: ("", 0)}


def test_every_document_with_a_line_counts(spark):
    page = " ".join(f"page{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    rows = [(i, page, host) for host, n in (("copies", 20), ("few", 19)) for i in range(n)]
    got = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("kept").count().collect()
    assert {r["kept"]: r["count"] for r in got} == {False: 20, True: 19}


def test_passages_with_replaced_words(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [(k, " ".join(word() for _ in range(30))) for k in range(5)] + [(5, "too short"), (6, None)]
    fill = lambda n: " ".join(word() for _ in range(n))
    changed = items[1][1].split()
    for k in (4, 11, 18, 25):
        changed[k] = word()
    tail = " ".join(items[2][1].split()[12:])
    docs = [(0, fill(100)), (1, f"{fill(9)} {items[0][1].upper().replace(' ', ', ')} {fill(9)}"), (2, f"{fill(50)} {' '.join(changed)}"),
            (3, f"{tail} {fill(20)}"), (4, " ".join(items[3][1].split()[:9])), (5, None), (6, ""), (7, "too short"), (8, items[4][1]), (8, items[4][1])]
    got = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["doc_word"], r["n_equal"]) for r in got.collect()) == [
        (1, 0, 9, 30), (2, 1, 50, 26), (3, 2, -12, 18), (8, 4, 0, 30)]


def test_masks_fit_between_any_two_replaced_words():
    for n in range(decontaminate.SHORTEST, decontaminate.WINDOW + 1):
        masks = decontaminate.MASKS if n == decontaminate.WINDOW else decontaminate.SHORT_MASKS
        placed = [{at + i for i, bit in enumerate(m) if bit == "1"} for m in masks for at in range(n - len(m) + 1)]
        assert all(any(not {a, b} & ones for ones in placed) for a in range(n) for b in range(a))


def test_passages_with_words_replaced_anywhere(spark):
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in (10, 12, 13, 40)}
    changed = lambda n, at: " ".join("other" if k in at else w for k, w in enumerate(items[n]))
    docs = [(n, changed(n, (a, b))) for n in (10, 12, 13) for a in range(n) for b in range(a + 1)] + [(40, changed(40, range(5, 40, 6)))]
    docs = [(i, n, f"before {text} after") for i, (n, text) in enumerate(docs)]
    got = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, n long, text string"),
                                      spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == [(i, n) for i, n, _ in docs]
    three = spark.createDataFrame([(0, changed(10, (1, 4, 7))), (1, changed(13, (1, 4, 7)))], "doc_id long, text string")
    assert decontaminate.find_passages(three, spark.createDataFrame([(n, " ".join(items[n])) for n in (10, 13)], "item_id long, text string")).count() == 0


def test_contaminated_documents_without_an_id(spark):
    passage = " ".join(f"p{k}" for k in range(20))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = spark.createDataFrame([(None, f"a {passage}"), (None, "clean"), (3, passage), (3, "also clean"), (4, None)], "doc_id long, text string")
    assert sorted(map(tuple, decontaminate.find_passages(docs, items).collect()), key=str) == [(3, 1, 0, 20), (None, 1, 1, 20)]
    assert sorted(map(tuple, decontaminate.without_passages(docs, items).collect()), key=str) == [(3, "also clean"), (4, None), (None, "clean")]


def test_urls(spark):
    urls = ["http://A.Net/x", "https://www.example.net/en/1", "http://example.com/de/2?x", "http://m.example.com/fr/3/?utm_source=f&b=2&a=1#t",
            "http://example.com/fr/3?a=1&b=2", "http://x.org", "no address", None, "http://badnet/", "ftp://net?/en", "http://a.org/fr/9", "http://example.com/fr/4"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://www.example.com/fr/3?b=2&a=1",), (None,), ("x",), ("http://a.org/fr/9",)], "url string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, jobs.URL_RULES, listed).collect()}
    assert got == {
        0: ("a.net", "/x", "net/", "block"), 1: ("www.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("example.com", "/de/2", "example.com/de/", "block"), 3: ("m.example.com", "/fr/3/", None, "block"),
        4: ("example.com", "/fr/3", None, "block"), 5: ("x.org", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("badnet", "/", None, "allow"), 9: ("net", "", None, "allow"), 10: ("a.org", "/fr/9", "org/fr/", "allow"),
        11: ("example.com", "/fr/4", None, "allow")}


def test_urls_against_a_plain_list(spark, monkeypatch):
    rng = random.Random(4)
    url = lambda: f"http://{rng.choice(['www.', 'm.', ''])}h{rng.randrange(9)}.com/{rng.randrange(60)}{rng.choice(['', '/', '?ref=x', '#top'])}"
    plain = lambda u: re.sub(r"(/|\?ref=x|#top)$", "", re.sub(r"//(www|m)\.", "//", u))
    pages, listed = [(i, url()) for i in range(2000)], [(url(),) for _ in range(150)]
    want = {i: "block" if plain(u) in {plain(x) for x, in listed} else "allow" for i, u in pages}
    for most in (url_filter.BROADCAST_BLOCKS, 0):
        monkeypatch.setattr(url_filter, "BROADCAST_BLOCKS", most)
        got = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), [], spark.createDataFrame(listed, "url string")).collect()
        assert len(got) == len(pages) and {r["page_id"]: r["verdict"] for r in got} == want


def _targets(sizes: dict, weights, budget, most) -> dict:
    """Share the budget by weight; what exceeds a source's limit goes to the others until none does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, out, open_ = budget * sum(sizes.values()), {}, set(order)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: share * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def test_source_mix(docs, rows, empty):
    plan = source_mix.mix_sources(docs, [3.0, 1.0, 2.0])
    got, size = {r["doc_id"]: r for r in plan.collect()}, {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += size[r[0]]
    want, taken = _targets(sizes, [3, 1, 2], 1.5, 2), defaultdict(int)
    for r in rows:
        own = got[r[0]]
        assert (own["size"], own["source_size"]) == (size[r[0]], sizes[r[3]]) and own["target"] == pytest.approx(want[r[3]])
        assert 0 <= own["taken"] <= 2 * own["size"]
        taken[r[3]] += own["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    mixed = source_mix.take_words(docs, plan)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r["doc_id"]] += len(WORD.findall(r["text"]))
    assert words == {i: r["taken"] for i, r in got.items() if r["taken"]}
    assert source_mix.mix_sources(empty, [3.0, 1.0, 2.0]).count() == 0


def test_mix_of_rows_with_equal_ids(spark):
    rows = [(None if i % 2 else 1, " ".join(f"r{i}w{k}" for k in range(i + 1)), f"s{i % 3}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, got = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    for r in jobs.mix_documents(spark, docs, "").collect():
        got[r["source"]] += len(r["text"].split())
    want = _targets(sizes, jobs.SOURCE_WEIGHTS, 1.5, 2)
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) <= 1 for s in want)


def test_held_out_quality_and_toxicity(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").withColumnRenamed("toxic", "label")
    scored = jobs.document_quality(spark, data_dir).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.97
    got = jobs.document_toxicity(spark, data_dir).join(labels, "doc_id").toPandas()
    assert (got.toxic == (got.label == 1)).mean() > 0.97


def test_chain_on_documents_it_has_not_seen(spark):
    from cohortkit.llm import toxicity
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    half = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    chain = toxicity.train_chain(docs, labels.where(half), ["quality", "toxic"])
    got = toxicity.score_documents(docs, chain, ["quality", "toxic"]).join(labels.where(~half), "doc_id").toPandas()
    assert ((got.p_toxic >= 0.5) == (got.toxic == 1)).mean() > 0.97
    odd = spark.createDataFrame([(1, None, 0.5), (2, "", 0.1)], "doc_id long, text string, p_toxic double")
    assert toxicity.score_documents(odd, chain, ["quality", "toxic"]).where("p_toxic < 0.5").count() == 2


def test_odd_tables(spark, odd):
    for job in (jobs.token_store, jobs.document_quality, jobs.document_secrets, jobs.line_quality, jobs.near_duplicates, jobs.mixed_sources, jobs.document_toxicity):
        n = spark.read.parquet(f"{odd}/documents.parquet").count()
        assert job(spark, odd).count() == n


def test_digests(spark, sf001, vocabulary):
    whole, start = Tokenizer.from_str(vocabulary), 0
    got = {r["doc_id"]: r for r in jobs.token_store(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect():
        ids = [*whole.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        own = got[r["doc_id"]]
        assert (own["start"], own["n_tokens"], own["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    none = [r for r in jobs.document_secrets(spark, sf001).collect() if not r["n_assign"] + r["n_access"] + r["n_hex"]]
    assert {r["base_sha256"] for r in none} == {hashlib.sha256(b"").hexdigest()}
