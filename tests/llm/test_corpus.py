"""Corpus operators against brute-force versions, public tokenizers and held-out rows.

All texts below are made up for the tests; odd rows (null, empty, repeated, very
long) are part of each table.
"""

from __future__ import annotations

import cProfile
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from bazaarlens.llm import (bpe, decontamination, exact_dedup, html_text, language_id, ngram_join, quality, sharding,
                            token_counts, url_filter)
from bazaarlens.llm.byte_vocabulary import read_vocabulary
from bazaarlens.llm.queries import URL_RULES, labelled_pages
from bazaarlens.sources.tables import read_table

SPACE = re.compile(r"[\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, id string, hash int"  # the last two clash with names used inside


def made_up_texts(seed: int = 5) -> list[str | None]:
    draw = random.Random(seed)
    words = [f"w{n}" for n in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One  two", "one two", "ONE two", "a" * 3000, "x " * 30_000]
    for _ in range(25):
        base = [draw.choice(words) for _ in range(draw.choice([4, 12, 60, 200]))]
        texts.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(draw.choice([" ", "  ", "\n"]).join(copy))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, text, "x", 1) for n, text in enumerate(made_up_texts())], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shingles(text: str | None, width: int) -> frozenset:
    words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return frozenset(tuple(words[n:n + width]) for n in range(max(1, len(words) - width + 1)) if words)


@pytest.mark.parametrize(("width", "threshold", "leaf"), [(3, 90, 200_000), (5, 80, 300)])
def test_similar_groups_equal_all_pairs(docs, width, threshold, leaf):
    sets = [shingles(text, width) for text in made_up_texts()]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = ngram_join.similar_groups(docs, width, threshold, leaf_shingles=leaf).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {n: (len(s), group[n]) for n, s in enumerate(sets)}
    assert len(got) == len(sets)


def test_exact_groups_equal_sql_of_normalised_texts(docs):
    groups: dict[str, list[int]] = {}
    for n, text in enumerate(made_up_texts()):
        groups.setdefault(SPACE.sub(" ", text or ""), []).append(n)
    want = {n: (min(g), len(g), n == min(g), hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for n in g}
    got = exact_dedup.duplicate_groups(docs, bucket_keys=2, part_rows=2).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert exact_dedup.drop_copies(docs).count() == len(groups)


def test_directory_splits_only_overfull_buckets(spark):
    keys = spark.createDataFrame([(n - (1 << 63),) for n in range(9)] + [(5,)], "hash long")
    depth, entries = exact_dedup.directory(keys.filter("hash >= 0"), 1)
    assert (depth, entries) == (0, [0])
    spread = spark.createDataFrame([((n << 61) - (1 << 63),) for n in range(8)], "hash long")
    depth, entries = exact_dedup.directory(spread, 2)
    assert depth == 2 and len(set(entries)) == 4


def test_tokens_equal_the_public_tokenizer(spark, vocabulary):
    from tokenizers import Tokenizer
    parts = ["'s", "'", " ", "  ", "\n", " ", "the", "ing", "Zoë", "中", "12", "½", "!?", "😀", "<|endoftext|>", "<|", "aaaa"]
    draw = random.Random(2)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)] + made_up_texts()
    own = Tokenizer.from_file(vocabulary)
    want = [own.encode(text or "", add_special_tokens=False).ids for text in texts]
    content = read_vocabulary(vocabulary)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = bpe.decode(bpe.encode(token_counts.count_tokens(table, content), content), content, into="back")
    for row in coded.collect():
        assert row.token_ids == want[row.doc_id]
        assert row.n_tokens == len(want[row.doc_id])
        assert row.back == (row.text or "")
    both = {r.doc_id: (r.token_ids, r.decoded) for r in bpe.round_trip(table, content).collect()}
    assert both == {n: (ids, texts[n] or "") for n, ids in enumerate(want)}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a < b) "</p>"</script></head><body class="has-sidebar">
<header>Site name</header><div class="main-menu"><a href=/>Home</a></div><!-- <p>no</p> -->
<article><h1>Title</h1><p>First &amp; best<br>line<p>Second <b>bold</b>&nbsp;text 1 < 2</p><aside>Advert</aside><p>Last.</p>
<section id="comments"><article><p>A reader wrote this.</p></article></section></article>
<form>Sign up</form><footer>&copy; Somebody</footer></body>"""


def test_main_text_keeps_the_article_alone():
    assert html_text.main_text(PAGE) == "Title First & best line Second bold text 1 < 2 Last."
    long = "Many words of an article that goes on for quite a while. " * 4
    plain = f"<div><a href=1>Home</a> <a href=2>News</a></div><div class=cookie-notice>{long}</div><div><p>{long}<p>{long}</div>"
    assert html_text.main_text(plain) == " ".join((long * 2).split())
    assert html_text.main_text("") == "" and html_text.main_text("<!-- <p <") == ""


def test_main_text_looks_into_blocks_around_the_article():
    page = '<aside><p>Advert</p></aside><{0}><article><p>One.</p><section id="discussion"><p>Two.</p></section></article></{1}>'
    for tag in ('div class="layout has-sidebar"', 'div class="search"', "form", 'div id="main-menu"'):
        assert html_text.main_text(page.format(tag, tag.split()[0])) == "One. Two."
    teaser = '<div class="sidebar-left"><article>Teaser</article></div><article>Text<div class="post-comments">No</div></article>'
    assert html_text.main_text(teaser) == "Text"
    long = "Many words of an article that goes on for quite a while. " * 4
    assert html_text.main_text(f"<form><p>{long}</p></form><div class=menu>Home</div>") == long.strip()


def test_main_text_keeps_every_line_between_its_ends():
    long = "Many words of an article that goes on for quite a while. " * 4
    menu = "<div><a href=1>Home</a></div>" * 4
    linked = "<p><a href=2>Source</a></p>" * 4
    page = f"{menu}<p>{long}</p>{linked}<p>Short.</p>{linked}<p>{long}</p><div class=ad>Buy</div><p>The end.</p>{menu}"
    sources = " ".join(["Source"] * 4)
    assert html_text.main_text(page) == f"{long}{sources} Short. {sources} {long}The end."


def test_main_text_ends_where_the_marked_text_does():
    long = "Many words of an article that goes on for quite a while. " * 4
    linked = "<p><a href=2>Linked words of the article</a></p>" * 5
    outside = "<p>Between the articles</p>" * 4
    page = f"{outside}<article><h1>Title</h1>{linked}<p>{long}</p></article>{outside}<article>A teaser</article>{outside}"
    assert html_text.main_text(page) == " ".join(["Title", *["Linked words of the article"] * 5, long.strip()])


def test_main_text_of_a_page_of_many_blocks():
    # Minutes of work if every advert were to read the rest of the page.
    page = "<div class=ad>Buy</div><p>Some words that say a little more.</p>" * 30_000
    assert html_text.main_text(page) == " ".join(["Some words that say a little more."] * 30_000)


def test_shards_are_even_and_follow_the_curve(spark):
    place = sharding.hilbert_index(np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)]), 3)
    assert sorted(place) == list(range(512))
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])[np.argsort(place)]
    assert (np.abs(np.diff(cells, axis=0)).sum(axis=1) == 1).all()
    rows = [(n, None if n % 7 == 0 else "hot", n % 5 or None, n) for n in range(203)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_chars int, slot long")
    shards: dict[int, list[int]] = {}
    for row in sharding.hilbert_shards(docs, ["source", "n_chars"], 8).collect():
        shards.setdefault(row.shard, []).append(row.slot)
    assert sorted(map(len, shards.values())) == [25] * 5 + [26] * 3
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sharding.hilbert_shards(docs.limit(0), ["source"], 8).count() == 0


def test_shards_tell_long_common_beginnings_apart(spark):
    rows = [(n, f"https://www.example.org/{n % 8}", n, n, n) for n in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, row int, rank int, before int")  # names used inside
    got = sharding.hilbert_shards(docs, ["source"], 8).collect()
    assert all(r.source.endswith(f"/{r.shard}") and r.row == r.rank == r.before == r.doc_id for r in got) and len(got) == 160


def test_leaks_are_found_whole_edited_and_nothing_else(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=6))
    items = [" ".join(word() for _ in range(size)) for size in (12, 30, 80)]
    filler = lambda: " ".join(word() for _ in range(150))
    edited = items[1].split()
    edited[3:12:4] = ["other"] * 3
    texts = [filler(), f"{filler()} {items[0].upper()}! {filler()}", f"{filler()} {' '.join(edited)}", items[2], None, "", filler()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    texts.append(f"{filler()} Three short, words! {filler()} three short")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, "three short words"), (5, "short three"), (6, "?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, 0), (2, 1), (3, 2), (7, 4)}
    assert decontamination.without_leaks(docs, benchmark).count() == 4
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_in_a_benchmark_of_many_unrelated_items(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=6))
    items = [" ".join(word() for _ in range(30)) for _ in range(900)]
    common = [word() for _ in range(12)]
    items.append(" ".join(common))
    filler = lambda: " ".join(word() for _ in range(40))
    texts = [f"{filler()} {text} {filler()}" for text in items] + [" ".join(draw.sample(common, 4)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(n, n) for n in range(len(items))}


def test_rules_and_reputations(spark):
    urls = [None, "no scheme", "http://A.Example.net/en/x?q", "http://a.example.net/de/", "ftp://example.com/de/#f",
            "http://x.org/fr/", "http://x.org", "http://notexample.com/de/"]
    urls += ["http://bad.site.org/p"] * 40 + ["http://good.site.info/p"] * 40
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    bad = spark.createDataFrame([(n, n < 48) for n in range(8, 88)], "page_id long, bad boolean")
    got = {r.page_id: r for r in url_filter.judge(pages, bad, URL_RULES).collect()}
    assert [got[n].host for n in range(4)] == ["", "", "a.example.net", "a.example.net"]
    assert [got[n].path for n in range(2, 7)] == ["/en/x", "/de/", "/de/", "/fr/", ""]
    assert [got[n].rule for n in range(8)] == [None, None, "example.net/en/", "net/", "example.com/de/", "org/fr/", None, None]
    assert (got[2].verdict, got[3].verdict, got[8].verdict, got[50].verdict) == ("allow", "block", "block", "allow")
    assert url_filter.judge(pages.limit(0), bad, URL_RULES).count() == 0


def test_host_reputation_equals_plain_python(spark):
    counts = {"a.one.org": (40, 35), "b.one.org": (30, 2), "two.org": (50, 5), "x.co.uk": (20, 19), "new.x.co.uk": (0, 0), "": (3, 1)}
    rows = [(host, n < bad) for host, (size, bad) in counts.items() for n in range(size)] + [("new.x.co.uk", None)]
    got = {r.host: r for r in url_filter.reputations(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    parents = {host: ("uk" if host.endswith("uk") else host[-3:], ".".join(host.split(".")[-3 if host.endswith("uk") else -2:])) for host in counts}
    start = {host: (62 + 0.5) / (143 + 1) for host in counts}
    for level in (lambda host: parents[host][0], lambda host: parents[host][1], lambda host: host):
        groups = {}
        for host, (size, bad) in counts.items():
            n, k, _ = groups.get(level(host), (0, 0, 0))
            groups[level(host)] = n + size, k + bad, start[host]
        off = sum((k - n * p) ** 2 / (n * p * (1 - p)) - 1 for n, k, p in groups.values() if n)
        alike = min(0.99, max(1e-4, off / sum(n - 1 for n, _, _ in groups.values() if n)))
        last = {name: (p * (1 / alike - 1) + k, (1 - p) * (1 / alike - 1) + n - k) for name, (n, k, p) in groups.items()}
        start = {host: last[level(host)][0] / sum(last[level(host)]) for host in counts}
    for host, (a, b) in last.items():
        share = a / (a + b)
        assert got[host].bad_share == pytest.approx(share)
        assert got[host].bad_least == pytest.approx(max(0, share - 1.645 * (share * (1 - share) / (a + b + 1)) ** 0.5))


def test_page_labels_come_from_equal_texts(spark, scratch):
    tables = {
        "documents": ([(1, 'A "good" text & more'), (2, "Bad text"), (3, None), (4, ""), (5, "Bad\ntext")], "doc_id long, text string"),
        "labels": ([(1, 1, 0), (2, 0, 0), (3, 0, 0), (4, 0, 1), (5, 1, 0)], "doc_id long, quality int, toxic int"),
        "pages": ([(1, "<article><h1>T</h1><p>A &#34;good&#x22; text<br>&amp; more</p></article>"), (2, "<article>Bad <b>text</b></article>"),
                   (3, None), (4, "<article></article>"), (5, "Bad text"), (6, "")], "page_id long, html string"),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/{name}.parquet")
    assert {(r.page_id, r.bad) for r in labelled_pages(spark, scratch).collect()} == {(1, False), (2, True)}


def test_held_out_languages(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = language_id.train(docs.filter("doc_id % 4 != 0"))
    held = docs.filter("doc_id % 4 = 0 and lang is not null").withColumn("p", language_id.predict(model))
    assert held.filter("p.lang_pred = lang").count() >= 0.97 * held.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("é",)], "text string").select(language_id.predict(model).alias("p"))
    assert [r.p.lang_pred == "und" for r in odd.collect()] == [True, True, True, False]


def test_quality_sample_keeps_good_documents(spark, sf001):
    docs, labels = (read_table(spark, sf001, name) for name in ("documents", "labels"))
    share = {r.label: r.share for r in quality.select(docs, labels).join(labels.select("doc_id", labels.quality.alias("label")), "doc_id")
             .selectExpr("label", "cast(kept as int) as k").groupBy("label").avg("k").toDF("label", "share").collect()}
    assert share[1] >= 0.98 and share[0] <= 0.6
    assert quality.select(docs.limit(0), labels).count() == 0
    assert quality.select(docs, labels.limit(0)).filter("kept").count() == docs.count()


def test_kth_largest_with_ties(spark):
    values = [0.0, 1.5, 1.5, 1.5, -3.0, 1e9]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert [quality.kth_largest(table, "v", k + 1) for k in range(6)] == sorted(values, reverse=True)


def test_long_words_of_two_letters_keep_apart(spark, vocabulary):
    # Words after the Thue-Morse sequence have equal hashes under any polynomial modulo a power of two.
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    content = read_vocabulary(vocabulary)
    assert {r.doc_id: r.decoded for r in bpe.round_trip(docs, content).collect()} == dict(enumerate(texts))
    assert {r.component_id for r in ngram_join.similar_groups(docs).collect()} == {0, 1}
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(vocabulary)
    assert [r.n_tokens for r in token_counts.count_tokens(docs, content).orderBy("doc_id").collect()] == [len(own.encode(t).ids) for t in texts]


def test_new_words_are_encoded_together(vocabulary):
    from tokenizers import Tokenizer
    draw = random.Random(4)
    words = ["".join(draw.choices("aeinorst", k=draw.randrange(4, 20))) for _ in range(20_000)] + ["ab" * 600, "<|endoftext|>"]
    made = bpe.encoder(read_vocabulary(vocabulary))
    made.lists(pa.array(words[-2:]))  # sets up what only long words need
    calls = cProfile.Profile()
    found = calls.runcall(made.lists, pa.array([" ".join(words[:-2]), *words[-2:]])).to_pylist()
    own = Tokenizer.from_file(vocabulary)
    assert found == [own.encode(text, add_special_tokens=False).ids for text in (" ".join(words[:-2]), *words[-2:])]
    assert sum(row.callcount for row in calls.getstats()) < 20_000


def test_overlapping_windows_sum_each_word_once(monkeypatch):
    draw = np.random.default_rng(6)
    basis = np.r_[draw.standard_normal((50, 8), np.float32), np.zeros((1, 8), np.float32)]
    space = decontamination.Space(draw.random(decontamination.SLOTS) + 0.1, draw.integers(0, 51, decontamination.SLOTS), basis)
    rows = np.cumsum([0, 5, 16, 0, 17, 32, 33, 500])
    slots = draw.integers(0, decontamination.SLOTS, rows[-1])
    starts, ends = decontamination._windows(rows)
    passages = decontamination._passages(slots, starts, ends)
    want = space.vectors(passages)
    size = np.sqrt(np.where(passages >= 0, space.idf[passages], 0) ** 2 @ np.ones(decontamination.WINDOW))
    summed, sums = [], decontamination.Space.sums
    monkeypatch.setattr(decontamination.Space, "sums", lambda self, slots: (summed.append((slots >= 0).sum()), sums(self, slots))[1])
    assert np.allclose(space.window_vectors(slots, starts, ends, size), want, atol=1e-5)
    assert sum(summed) == len(slots)
