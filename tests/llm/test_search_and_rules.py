"""Whitening, ranked search and voting rules against brute-force versions.

All rows are made up for the tests; odd ones (null, empty, repeated, very long)
are part of each table.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.llm import lexical_search, quality_rules, whitening
from bazaarlens.sources.tables import read_table

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts(count: int = 300) -> list[str | None]:
    draw = random.Random(3)
    words = [f"w{n}" for n in range(300)] + ["Straße", "ÉTÉ", "été", "中文", "a-b", "x_y", "|", "##"]
    weights = [1 / (n + 1) for n in range(len(words))]
    texts = [" ".join(draw.choices(words, weights, k=draw.choice([0, 1, 7, 30, 200]))) for _ in range(count)]
    return [None, "", " \n", "?!", "w1 " * 30_000, *texts, *texts[:20], "line one\nline one\n\nline two\n line one"]


def expected_ranks(texts: list[str | None], items: list[str | None], k: int) -> set[tuple]:
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    held = [Counter(TERM.findall(lower(text))) for text in texts]
    n_docs, n_terms = sum(map(bool, held)), sum(sum(c.values()) for c in held)
    used = Counter(term for c in held for term in c)
    out = set()
    for item, text in enumerate(items):
        scores = []
        for doc, terms in enumerate(held):
            m = 10 + 90 * sum(terms.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * used[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t in set(TERM.findall(lower(text))) if t in terms)
            scores.append((-score, doc))
        out |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k]) if score}
    return out


@pytest.mark.parametrize("most_terms", [1_000_000, 20])
def test_search_equals_scoring_every_document(spark, most_terms):
    texts = made_up_texts()
    items = [None, "", "nowhere", "W1 w1 w2", "ÉTÉ été 中文", *texts[5:25]]
    docs = spark.createDataFrame([(n, text, "x", 0) for n, text in enumerate(texts)], "doc_id long, text string, item string, rank int").repartition(3)
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = lexical_search.search(docs, asked, k=7, most_terms=most_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(expected_ranks(texts, items, 7))


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "w1")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs.withColumn("text", F.lit(None).cast("string")), items).count() == 0


def test_whitening_equals_a_dense_decomposition(spark):
    draw = np.random.default_rng(2)
    good = (draw.standard_normal((400, 30)) * np.linspace(3, 1, 30) + 2).tolist()
    rows = [*good, good[0], None, [1.0] * 29 + [None], [float("nan")] * 30, [float("inf")] * 30, [1.0, 2.0], []]
    table = spark.createDataFrame([(n, v, 1) for n, v in enumerate(rows)], "vec_id long, v array<double>, n int").repartition(3)
    got = whitening.whiten(table.withColumn("x", whitening.quantised(F.col("v"), 1024, 100_000)), "vec_id", "x").toPandas()
    x = np.floor(1024 * np.array([*good, good[0]])) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    white = got.pivot(index="vec_id", columns="component", values="whitened")
    want = centred @ axes / np.sqrt(values)
    assert list(white.index) == list(range(401)) and list(white.columns) == list(range(1, 9))
    assert np.abs(np.abs((white.to_numpy() * want).mean(axis=0)) - 1).max() < 1e-9
    assert np.abs(np.abs(white.to_numpy()) - np.abs(want)).max() < 1e-8
    first = got[got.vec_id == 0]
    assert np.allclose(first.explained, values / (centred ** 2).sum() * len(x), rtol=1e-9)
    assert got.identity_error.max() < 1e-9 and set(got.n) == {401}
    sums = [int(s) for s in x.sum(axis=0)]
    assert first.deviation.iloc[0] == sum((401 * int(a) - s) ** 2 for a, s in zip(x[0], sums, strict=True))


def test_whitening_without_spread_or_rows(spark):
    table = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, x array<long>")
    assert whitening.whiten(table, "vec_id", "x").count() == 0
    assert whitening.whiten(table.limit(0), "vec_id", "x").count() == 0
    flat = table.union(spark.createDataFrame([(3, [8, 6])], table.schema))
    assert {r.component for r in whitening.whiten(flat, "vec_id", "x").collect()} == {1}


def test_leading_pairs_of_close_and_equal_eigenvalues():
    draw = np.random.default_rng(5)
    axes = np.linalg.qr(draw.standard_normal((300, 300)))[0]
    values = np.r_[5.0, 5.0, 4.0, 4.0 - 1e-4, np.linspace(3.9, 0, 296)]
    matrix = axes * values @ axes.T
    found, vectors = whitening.leading_pairs(lambda block: matrix @ block, 300, 4)
    assert np.allclose(found, values[:4], atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12


def test_rule_counts_equal_plain_python(spark):
    texts = [*made_up_texts(60), "a b c d e f g h " * 3, "a a a a a a a a a", " ".join(map(str, range(30))) + " 3 4 5 6 7 8 9 10 11"]
    docs = spark.createDataFrame([(n, text, 7, "x") for n, text in enumerate(texts)], "doc_id long, text string, n_words int, votes string")
    for row in quality_rules.judge(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[n:n + 8]) for n in range(len(words) - 7))
        repeated = {n + k for n in range(len(words) - 7) if runs[tuple(words[n:n + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_votes_tell_good_texts_without_labels(spark, sf001):
    docs, labels = (read_table(spark, sf001, name) for name in ("documents", "labels"))
    judged = quality_rules.judge(docs).join(labels, "doc_id").filter("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    share = dict(map(tuple, judged.collect()))
    assert share[1] >= 0.98 and share[0] <= 0.4
