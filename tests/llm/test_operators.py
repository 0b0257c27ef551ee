"""Corpus operators against brute force, on small rows built here and with odd ones among them."""

from __future__ import annotations

import hashlib
import html
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscore.llm import decontamination, mixing, ngram_join, page_text, quality_neighbours, quality_rules, secret_scan, suffix_dedup, token_counts, url_rules
from txnscore.llm.components import connected_components
from txnscore.sources.workspace import shared_root

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, " \n\t ", "one", "Ünï cödé  words here", "x" * 3000, "same words " * 400]


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice("alpha beta gamma delta omega river stone cloud field ñandú".split()) + str(draw.randrange(30)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = [prose(i, 60) for i in range(12)]
    near = [[*base[0][:i], "CHANGED", *base[0][i + 1 :]] for i in (0, 10, 30, 59)]
    shared = [[*prose(100 + i, 20), *base[1][:30]] for i in range(6)]
    return [" ".join(w) for w in (*base, *near, *shared, base[2], base[2])] + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, hits int").repartition(3)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (1, 0)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_groups_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = WORDS.findall(lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 4
    kept = ngram_join.one_per_group(docs.unionAll(docs))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


def test_similar_groups_of_one_template(spark):
    """Texts that share most of a template, just below, at and above the similarity."""
    base, size = prose(9, 104), 5
    texts = [" ".join(base[:cut] + prose(1000 + i, 104 - cut)) for i, cut in enumerate([88, 90, 92, 93, 94, 95, 96, 98] * 5)]
    grams = [{tuple(words[i : i + size]) for i in range(len(words) - size + 1)} for words in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 5 * len(grams[a] & grams[b]) >= 4 * len(grams[a] | grams[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 2 < len(set(group)) < len(texts)
    got = ngram_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {row.doc_id: row.component_id for row in got.collect()} == dict(enumerate(group))


def test_sketches_never_hide_shared_ngrams():
    draw = np.random.default_rng(1)
    for n, m, both in [(1, 1, 1), (3, 900, 2), (500, 600, 450), (4000, 70, 60)]:
        grams = draw.integers(0, 1 << 64, n + m, dtype=np.uint64)
        assert ngram_join._most_shared(ngram_join._sketch(grams[:n]), ngram_join._sketch(grams[n - both : n - both + m])) >= both
    crowded = np.arange(2000, dtype=np.uint64)  # all leading bits alike
    assert ngram_join._most_shared(ngram_join._sketch(crowded), ngram_join._sketch(crowded)) >= 2000


def test_leaks_equal_a_scan_for_every_window(spark, docs, texts):
    items = {1: " ".join(texts[1].split()[5:25]), 2: "one", 3: None, 4: "", 5: texts[3].upper()}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for blocks in (1_000_000, 20):
        found, name = decontamination.leaks(docs, benchmark, block_words=blocks)
        got = {row.doc_id: (row[name["n_words"]], sorted(row[name["hits"]]), sorted(row[name["items"]])) for row in found.collect()}
        for i, text in enumerate(texts):
            words, hits, which = pattern.findall(lower(text)), set(), set()
            for item, passage in items.items():
                wanted = pattern.findall(lower(passage))
                for start in range(max(1, len(wanted) - 9)) if wanted else []:
                    window = wanted[start : start + 10]
                    for at in range(len(words) - len(window) + 1):
                        if words[at : at + len(window)] == window:
                            hits |= set(range(at, at + len(window)))
                            which.add(str(item))
            assert got[i] == (len(words), sorted(hits), sorted(which))
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {1, 3} & {row.doc_id for row in clean.collect()} == set()


def test_repeated_passages_equal_a_scan(docs, texts):
    got = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, row.kept) for row in suffix_dedup.without_repeats(docs).collect()}
    first: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = [True] * 50
        spans = sum(now and not before for now, before in zip(gone, [False, *gone]))
        assert got[i] == (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))


@pytest.mark.parametrize("rows_per_batch", [3, 50])
def test_repeated_passages_do_not_depend_on_batches(spark, docs, rows_per_batch):
    whole = sorted(suffix_dedup.without_repeats(docs).collect())
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_per_batch)
    try:
        assert sorted(suffix_dedup.without_repeats(docs).collect()) == whole
    finally:
        spark.conf.set(setting, before)


def test_texts_that_share_an_id_are_cut_one_by_one(spark):
    first, own, end = (" ".join(prose(i, 30)) for i in (50, 51, 52))
    rows = [(0, first), (5, first), (5, own), (7, own + end), (8, end), (9, first), (9, own)]
    got = suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = sorted((row.doc_id, len(row.kept)) for row in got.collect())
    assert kept == sorted([(0, len(first.encode())), (5, 0), (5, len(own.encode())), (7, len(end.encode())), (8, 0), (9, 0), (9, 0)])


def test_one_passage_over_several_ranges_keeps_its_first_document(spark):
    rows = [(i, "passage of fifty bytes that stands in every text ." + "!" * (i % 2)) for i in range(300)]
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = {row.doc_id: len(row.kept) for row in suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == {i: {0: 50, 1: 1}.get(i, 0) for i in range(300)}


def test_steps_between_repeated_passages_store_less_than_the_texts(spark):
    halves = [" ".join(prose(i, 150)) for i in range(300)]
    rows = [(i, halves[i] + halves[i * 7 % 300][i % 40 :]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)

    def stored() -> int:
        return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(shared_root(spark).removeprefix("file:")) for name in names)

    before = stored()
    assert suffix_dedup.without_repeats(docs).where("n_removed > 0").count() > 200
    assert stored() - before < sum(len(text.encode()) for _, text in rows)


def test_measures_equal_plain_counts(docs, texts):
    got = {row.doc_id: row.m for row in docs.select("doc_id", quality_rules.measures(F.col("text")).alias("m")).collect()}
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
        again = {at + step for at, w in enumerate(windows) if windows.count(w) > 1 for step in range(5)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))


def test_binomial_tail_is_exact(spark):
    cases = [(1000, 3, 0.01), (50_000, 90, 0.0025), (400, 0, 0.01), (30, 2, 0.3)]
    got = spark.range(1).select(*[quality_rules.binomial_tail(F.lit(n).cast("long"), F.lit(k).cast("long"), p) for n, k, p in cases]).first()
    for value, (n, k, p) in zip(got, cases, strict=True):
        assert value == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-8)


def test_cutoffs_reject_junk_and_spare_good_texts(spark):
    rows = [(i, " ".join(prose(i, 20)) if i % 5 else " ".join(w + "###" for w in prose(i, 20)), "en") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(1).alias("quality"))
    kept = {row.doc_id for row in quality_rules.good_documents(docs, labels).collect()}
    assert kept == {i for i in range(6000) if i % 5}
    unlabelled = quality_rules.quality_report(docs, labels.where("false"))
    assert unlabelled.where("kept").count() == 6000  # no cutoff is safe without labels


def test_guaranteed_languages_lose_few_good_texts(spark):
    """Six languages use signs to different degrees; a third of their good texts is labelled, of the seventh language only ten."""
    draw = random.Random(8)
    rows = []
    for lang in range(7):
        for _ in range(9000 if lang < 6 else 500):
            signs = draw.expovariate(2.0 / (lang + 1)) if draw.random() < 0.2 else 0
            rows.append((len(rows), f"l{lang}", " ".join(str(draw.random())[2:7] for _ in range(12)) + " " + "#" * int(signs * 4)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(8)
    labels = docs.where("doc_id % 3 = 0 and (lang != 'l6' or doc_id < 54030)").selectExpr("doc_id", "1 as quality")
    report = quality_rules.quality_report(docs, labels).join(docs.select("doc_id", "lang"), "doc_id").where("not base_failed")
    found = {r.lang: r for r in report.groupBy("lang").agg(F.avg((~F.col("kept")).cast("int")).alias("lost"), F.every("guaranteed").alias("sure"), F.some("guaranteed").alias("any")).collect()}
    assert all(r.sure == r.any for r in found.values())
    assert sum(r.sure for r in found.values()) >= 4 and not found["l6"].sure
    assert all(r.lost <= quality_rules.FALSE_REJECTIONS for r in found.values() if r.sure)


def test_languages_with_few_labels_share_a_cutoff(spark):
    lang = lambda i: ["en", "en", "en", "de", "fr", f"x{i}" if i % 35 else None][i % 6]
    rows = [(i, " ".join(w + "###" * (i % 7 == 0) for w in prose(i, 20)), lang(i)) for i in range(4000)] + [(4000, " ".join(w + "###" for w in prose(1, 20)), "new")]
    # Signs belong to good texts of this language, so the common cutoff does not suit it.
    rows += [(i, " ".join(w + "#" for w in prose(i, 20)), "code") for i in range(5001, 5005)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.where("doc_id != 4000").select("doc_id", F.when((F.col("doc_id") < 4000) & (F.col("doc_id") % 7 == 0), 0).otherwise(1).alias("quality"))
    kept = {row.doc_id for row in quality_rules.quality_report(docs, labels).where("kept").collect()}
    assert kept == {i for i in range(4000) if i % 7} | set(range(5001, 5005))
    assert {row.doc_id for row in quality_rules.good_documents(docs, labels).collect()} == kept


def test_secrets_need_their_counterpart_when_weak(spark):
    # All credentials here are made up for the test.
    key = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3fG5hJ7k"
    texts = ["é password = 'hunter22' end", "AKIA" + "Z" * 16 + " and " + "0a" * 12, f"{key} alone", f"login: bob42 {key}", f"login: bob42 {'x ' * 200}{key}", "token=abc", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {row.doc_id: row.spans for row in secret_scan.secret_report(docs).collect()}
    assert got == {0: "assign:2:22", 1: "access:0:20,hex:25:49", 2: "", 3: "user:0:12,key:13:53", 4: "", 5: "", 6: "", 7: ""}
    clean = {row.doc_id: row.text for row in secret_scan.without_secrets(docs).collect()}
    assert clean[0] == "é [secret]' end" and clean[3] == "[secret] [secret]" and clean[2] == texts[2] and clean[6] is None


def test_links_beside_checksums_stay(spark):
    # All credentials and checksums here are made up for the test.
    sha1 = "0a1b2" * 8
    texts = [f"Download https://example.org/files/readme.html now. Checksum {sha1}", f"account: bob42 pushed {sha1} to https://example.org/x", "db is pg://bob:hunter2@db.example.org/main", "see https://example.org:80/a@b and a/path/that/is/exactly/forty/letters/ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = {row.doc_id: row.text for row in secret_scan.without_secrets(docs).collect()}
    assert clean == {0: texts[0].replace(sha1, "[secret]"), 1: texts[1].replace(sha1, "[secret]"), 2: "db is [secret]db.example.org/main", 3: texts[3]}


def test_secret_counts_equal_plain_scans(spark, docs, texts):
    """Texts with made-up credentials of every kind, in random order."""
    draw = random.Random(6)
    parts = ["password: hunter22", "API_key='abc'", "token = x", "AKIA" + "A1" * 9, "AKIAX", "0a" * 12, "ab12" * 5, "é", "secret", "=", "words here"]
    rows = [" ".join(draw.choices(parts, k=draw.randrange(9))) for _ in range(60)] + texts
    kinds = {"assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    for row in secret_scan.secret_report(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")).collect():
        found = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, group, least)) in enumerate(kinds.items()) for m in re.finditer(pattern, rows[row.doc_id] or "") if len(m[group]) >= least)
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(f[1] == rank for f in found) for rank in range(3)]
        assert row.base_sha256 == hashlib.sha256(",".join(f[2] for f in found).encode()).hexdigest()


def test_secrets_beside_long_counterparts(spark):
    # All credentials here are made up for the test.
    key = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3fG5hJ7k"
    url = "s3://" + "bucket-" * 70
    far = lambda gap: f"{url}{' ' * gap}{key}"
    texts = ["- " * 250 + f"{url} ({key})", f"{key} {url}", far(200), far(201), f"token={'q' * 700} login: bob42"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {row.doc_id: row.spans for row in secret_scan.secret_report(docs).collect()}
    n = len(url)
    assert got == {0: f"endpoint:500:{500 + n},key:{502 + n}:{542 + n}", 1: f"key:0:40,endpoint:41:{41 + n}", 2: f"endpoint:0:{n},key:{n + 200}:{n + 240}", 3: "", 4: "assign:0:706,user:707:719"}


def test_url_rules_and_redirects(spark):
    link = lambda to: f'<head><link rel="canonical" href="{to}"></head>'
    pages = [
        (1, "http://Shop.example.com/en/a", ""),
        (2, "http://www.example.com/en/a?x", None),
        (3, "https://alias.org/p/", link("http://hop.org/q")),
        (4, "http://hop.org/q.html#top", "<META http-equiv=refresh content='0; url=http://b.net/es/x'>"),
        (5, "http://b.net/es/x", ""),
        (6, None, ""),
        (7, "nonsense", ""),
        (8, "http://both.org/", link("http://b.com/ok") + "<meta http-equiv='refresh' content='0;url=http://b.net/fr/y'>"),
        (9, "http://b.com/ok", ""),
        (10, "http://b.net/fr/y", ""),
    ]
    got = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_rules.url_report(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got[1] == ("shop.example.com", "/en/a", "example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert [got[i][3] for i in (3, 4, 5)] == ["block"] * 3 and got[3][2] is None
    assert got[6] == got[7] == ("", "", None, "allow")
    assert [got[i][3] for i in (8, 9, 10)] == ["allow", "allow", "block"]


def test_relative_redirects_and_queries(spark):
    to = lambda target: f"<meta http-equiv='refresh' content='0; url={target}'>"
    pages = [
        (1, "http://a.net/old/p", to("/es/x")),
        (2, "http://b.org/", to("//a.net/es/x?utm_source=b")),
        (3, "https://a.net/old/q", to("../es/./x#top")),
        (4, "http://a.net/es/x", ""),
        (5, "http://c.org/index.php?id=1", to("http://a.net/es/x")),
        (6, "http://c.org/index.php?id=2", ""),
        (7, "http://c.org/other", to("index.php?id=1&amp;gclid=5")),
        (8, "http://c.org/index.php?page=3", to("?id=1")),
        (9, "http://c.org/mail", to("mailto:x@a.net")),
        (10, "http://c.org", to("other")),
    ]
    got = url_rules.url_report(spark.createDataFrame(pages, "page_id int, url string, html string"))
    assert {row.page_id for row in got.where("verdict = 'block'").collect()} == {1, 2, 3, 4, 5, 7, 8, 10}


def test_mixing_meets_the_target_shares(spark):
    rows = [(i, "word " * (1 + i % 7), ["a", "a", "a", "b", None][i % 5], ["en", "de"][i % 2]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = mixing.mixed(docs)
    for column in ("source", "lang"):
        totals = [(row.n, row.p) for row in got.groupBy(column).agg(F.sum("n_words").alias("n"), F.sum(F.col("n_words") * F.col("probability")).alias("p")).collect()]
        power = sum(n ** mixing.FLATTEN[column] for n, _ in totals)
        for n, p in totals:
            assert p / sum(p for _, p in totals) == pytest.approx(n ** mixing.FLATTEN[column] / power, rel=0.03)
    share = got.agg(F.avg(F.col("sampled").cast("int")) - F.avg("probability")).first()[0]
    assert abs(share) < 0.05 and mixing.mixed(docs.limit(0)).count() == 0


def test_mixing_keeps_its_share_beside_tiny_sources(spark):
    source = lambda i: "tiny" if i == 0 else "hot" if i % 3 == 0 else f"s{i % 20}"
    docs = spark.createDataFrame([(i, "word " * (5 if i == 0 else 200), source(i), "en") for i in range(3000)], "doc_id long, text string, source string, lang string")
    got = mixing.mixed(docs)
    words = F.sum("n_words")
    assert got.agg(F.sum(F.col("n_words") * F.col("probability")) / words).first()[0] == pytest.approx(mixing.KEPT_WORDS, rel=1e-6)
    chance = {row.source: row.p for row in got.groupBy("source").agg(F.max("probability").alias("p")).collect()}
    assert chance["tiny"] == 1 and chance["hot"] < chance["s1"] < 1


def test_token_counts_equal_the_tokenizer(docs, texts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    special = docs.limit(1).selectExpr("-1L doc_id", "'a <|endoftext|>  b''s\n\n' text").unionByName(docs.select("doc_id", "text"))
    tokenizer = Tokenizer.from_file(path)
    want = {row.doc_id: len(tokenizer.encode(row.text or "", add_special_tokens=False).ids) for row in special.collect()}
    assert {row.doc_id: row.n_tokens for row in token_counts.token_counts(special, path).collect()} == want


def test_page_text_is_the_article(spark):
    page = "<html><head><title>T</title></head><body><nav><a>Menu words here</a></nav><div class='ad'>Buy &amp; go now</div><article><h1>Big  &lt;One&gt;</h1><p><b>Bo</b>ld.<br><p>Yes.</p><script>no()</script></article><div id=comments>I think so too</div><footer>Foot</footer>"
    pages = [(1, "u", page), (2, "u", None), (3, "u", ""), (4, None, page.replace("article>", "div>")), (5, "u", "<nav>only a menu"), (6, "u", "plain &eacute; text")]
    got = {row.page_id: row.text for row in page_text.page_texts(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {1: "Big <One> Bold. Yes.", 2: "", 3: "", 4: "Big <One> Bold. Yes.", 5: "", 6: f"plain {html.unescape('&eacute;')} text"}


def test_page_text_keeps_links_and_lists_of_the_article(spark):
    page = "<body><nav><ul><li><a>Many words of a menu</a></li></ul></nav><article><p>{}</p></article><footer>Foot</footer>"
    rich = page.format("Short start.</p><ul>" + "<li><a>one</a></li>" * 30 + "</ul><p>See <a href='/x'>this page</a> for " + "more " * 40)
    pages = [(0, "u", rich), *[(i, "u", page.format("Plain text.")) for i in range(1, 40)], (40, "u", "<body><ul><li><a>Home page</a></li></ul><p>Read <a>all of it</a> here and now, it is worth the time.</p>")]
    got = {row.page_id: row.text for row in page_text.page_texts(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got[0] == " ".join(["Short start.", *["one"] * 30, "See this page for", *["more"] * 40])
    assert got[1] == "Plain text." and got[40] == "Read all of it here and now, it is worth the time."


def test_page_text_survives_wrappers_and_stray_quotes(spark):
    """Classes of the whole page, of wrappers around menu and article, and names that only begin like others leave out nothing."""
    menu, article = "<nav>" + "<a>Many words of a menu</a>" * 9 + "</nav>", "<article><p>{}</p></article>"
    bodies = {
        "wrapper": f"<body><div class=wrapper>{menu}<div class=menu-box>{'Other words ' * 20}</div>{article}</div>",
        "social": f"<body class='social'>{menu}{article}",
        "icon": f"<body>{menu}<svg-icon name=x></svg-icon>{article}",
        "drawing": f"<body>{menu}<svg width=3 />{article}",
        "quote": f"<body>{menu}{article.replace('<p>', '<p title=it' + chr(39) + 's>')}",
        "comment": f"<body><!-->{menu}{article}<!-- left open",
        "data": f"<body><section data-id='comments'>{article}</section>",
    }
    pages = spark.createDataFrame([(i, "u", body.format(f"Text of {name}.")) for i, (name, body) in enumerate(bodies.items())], "page_id int, url string, html string")
    assert [row.text for row in page_text.page_texts(pages).orderBy("page_id").collect()] == [f"Text of {name}." for name in bodies]


@pytest.mark.parametrize("broken", ["<a title='", '<p "', "<div>", "<a", "<!-", "<script>", "</b x=", "=' \"<i>"])
def test_broken_pages_take_linear_time(broken):
    page = broken * ((1 << 20) // len(broken))
    start = time.process_time()
    page_text.main_text(page, {})
    assert time.process_time() - start < 5


def test_best_stretch_equals_all_stretches():
    draw = random.Random(4)
    for _ in range(300):
        scores = [draw.choice([-2, -1, -1, 0, 1, 2]) for _ in range(draw.randrange(12))]
        low, high = page_text.best_stretch(scores)
        assert sum(scores[low:high]) == max([0, *(sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1))])


def test_quality_scores_on_held_out_rows(spark):
    rows = [(i, " ".join(prose(i, 40)) if i % 2 else " ".join(w.upper() + "!!" for w in prose(i, 40))) for i in range(600)] + [(900, ""), (901, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 900").selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    got = quality_neighbours.quality_scores(docs, labels)
    unseen = got.where("held_out").join(labels, "doc_id")
    assert unseen.count() > 50 and unseen.where("quality != predicted").count() == 0
    assert {row.score for row in got.where("doc_id >= 900").collect()} == {0.0}
    assert quality_neighbours.quality_scores(docs, labels.where("false")).where("score > 0").count() == 0


def test_digest_of_no_items_is_that_of_nothing(spark, docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    row = decontamination.leak_report(docs, nothing).first()
    assert (row.n_hit, row.items_sha256, row.contaminated) == (0, hashlib.sha256(b"").hexdigest(), False)


def test_a_repeated_item_counts_once_for_every_block_size(spark, docs, texts):
    passage = " ".join(texts[1].split()[5:25])
    benchmark = spark.createDataFrame([(1, passage), (1, passage), (2, passage)], "item_id long, text string").coalesce(1)
    for blocks in (1_000_000, 5):
        found, name = decontamination.leaks(docs.where("doc_id = 1"), benchmark, block_words=blocks)
        assert sorted(found.first()[name["items"]]) == ["1", "2"]


def test_no_partitions_give_no_groups(docs):
    assert ngram_join.similar_groups(docs.where("false")).count() == 0
