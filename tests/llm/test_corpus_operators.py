"""Corpus operators on small tables with nulls, copies and odd texts, against brute force."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from mistgrid.llm.decontamination import contained_items
from mistgrid.llm.embedding_dedup import embedding_links
from mistgrid.llm.language_id import train_language_model, with_language
from mistgrid.llm.line_dedup import KEY_PASSES, dedup_lines, shared_keys
from mistgrid.llm.lm_scoring import BACKOFF, score_documents
from mistgrid.llm.simhash_dedup import simhash_groups, text_fingerprint
from mistgrid.llm.url_filter import Rule, judge_urls
from mistgrid.session import Stages, path_exists

DOCS = "doc_id long, text string, fingerprint string, n int"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def components(n, linked):
    label = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = [sentence(rng, 80) for _ in range(6)]
    texts = [None, "", " ", *base, *(t.replace(t.split()[k], "zz") for k in range(5) for t in base), base[0]]
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)]
    prints = [text_fingerprint((t or "").encode(), 3) for t in texts]
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash_groups(spark.createDataFrame(rows, DOCS), shingle_words=3).collect()}
    label = components(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert found == {k: (prints[k], label[k]) for k in range(len(texts))}
    assert simhash_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_lines_stay_once(spark):
    rng = random.Random(2)
    long, other = sentence(rng, 60), sentence(rng, 60)
    near = long.replace(long.split()[30], long.split()[30][:-1] + "x")
    rows = [(1, f"{long}\n\nShort one.", "x", 1), (2, f"{other}\nshort  ONE\n---\n---", "x", 1), (3, near, "x", 1), (4, None, "x", 1), (5, "", "x", 1)]
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (rows[0][1], 3, 0), 2: (f"{other}\n---\n---", 4, 1), 3: ("", 1, 1), 4: (None, 0, 0), 5: ("", 1, 0)}


def test_line_keys_are_shuffled_once(spark):
    """Made-up lines 1 and 2 share a passage, 3 shares none; 2 has more copies."""
    lines = spark.createDataFrame([(1, [5], 1, 20), (2, [5], 4, 30), (3, [6], 1, 20)], "id long, chosen array<long>, copies long, length int")
    shares = [shared_keys(lines, share) for share in range(KEY_PASSES)]
    assert sorted((r.id, r.length, r.hub, r.hub_length) for share in shares for r in share.collect()) == [(1, 20, 2, 30), (2, 30, 2, 30)]
    assert all(share._jdf.queryExecution().sparkPlan().toString().count("Generate") == 1 for share in shares)


def test_line_keys_leave_the_disk(spark, scratch):
    """The keys of all lines are the largest table; only those of distinct lines are needed later."""
    stages = Stages(spark)
    assert dedup_lines(spark.createDataFrame([(1, "one line\none line", "x", 1)], DOCS), stages=stages).first().n_removed == 1
    assert not path_exists(spark, stages.path("keyed_lines")) and "chosen" not in stages.load("lines").columns
    named = Stages(spark, f"{scratch}/named")
    named.keep(spark.range(2), "numbers")
    named.discard("numbers")
    assert named.done("numbers")


def test_lines_with_replaced_words_are_near_copies(spark):
    rng = random.Random(7)
    lines = [sentence(rng, n) for n in (8, 12, 50, 120) for _ in range(5)]
    copies = [" ".join("zzzzz" if k % 10 == 4 else word for k, word in enumerate(line.split())) for line in lines]
    rows = [(k, text, "x", 1) for k, text in enumerate(lines + copies)]
    found = {r.doc_id: r.n_removed for r in dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {k: int(k >= len(lines)) for k in range(len(rows))}


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(3)
    items = [sentence(rng, n) for n in (3, 5, 12, 30, 40)] + [None, ""]
    docs = [None, "", items[0], items[0] + " more"] + [f"{sentence(rng, 200)} {i.upper()}! {sentence(rng, 50)}" for i in items[1:5]]
    cut = items[4].split()
    docs += [" ".join(cut[:36]), " ".join(cut[:25]), sentence(rng, 300)]

    def shingles(text):
        w = (text or "").lower().replace("!", "").split()
        return {" ".join(w[k:k + 5]) for k in range(max(1, len(w) - 4))} - {""}

    def holds(doc, item):
        if len((item or "").split()) < 5:
            return bool(item) and f" {item} " in f" {doc} "
        return len(shingles(item) & shingles(doc)) >= 0.8 * len(shingles(item))

    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if holds(doc, item)}
    found = contained_items(spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(docs)] * 2, DOCS),
                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected) and (3, 0) in expected and len(expected) >= 7


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(10, 16))
    vectors = [(centres[k % 10] + rng.normal(size=16) * 0.06).tolist() for k in range(150)]
    vectors += [vectors[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    labels = [k % 2 for k in range(150)] + [0] * 5 + [None]
    unit = [None if v is None or None in v or not np.isfinite(v).all() or not any(v) else np.array(v) / np.linalg.norm(v) for v in vectors]

    def linked(a, b):
        return a != b and labels[a] == labels[b] and unit[a] is not None and unit[b] is not None and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98

    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(spark.createDataFrame(
        list(zip(range(len(vectors)), vectors, labels)), "vec_id long, embedding array<double>, label int")).collect()}
    label = components(len(vectors), linked)
    assert found == {k: (sum(linked(k, j) for j in range(len(vectors))), label[k]) for k in range(len(vectors))}


def test_url_verdicts(spark):
    urls = ["https://A.com/x?y", "http://www.b.net/fr/1#z", "http://b.org/bad/", "http://b.org/good", "nothing", None, "http://acom/"]
    listed = spark.createDataFrame([("b.org/bad",), (None,), ("b.org/bad",)], "canonical string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, [Rule("allow", "com"), Rule("block", "net", "/fr/")], listed).collect()}
    assert found == {0: ("a.com", "/x", "com/", "allow"), 1: ("www.b.net", "/fr/1", "net/fr/", "block"), 2: ("b.org", "/bad/", None, "block"),
                     3: ("b.org", "/good", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("acom", "/", None, "allow")}


def test_scores_equal_direct_counts(spark):
    texts = ["a b a b c", "A b. d", None, "", "c"]
    words = [(t or "").lower().replace(".", "").split() for t in texts]
    one, two = Counter(w for t in words for w in t), Counter(p for t in words for p in zip(t, t[1:]))

    def score(t):
        return sum(log10(two[a, b] / one[a]) if two[a, b] else log10(BACKOFF * one[b] / one.total()) for a, b in zip([None, *t], t))

    found = {r.doc_id: (r.n_words, r.log10_score) for r in score_documents(spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], DOCS)).collect()}
    assert found == {k: (len(t), pytest.approx(score(t))) for k, t in enumerate(words)}


def test_scores_with_longer_context(spark):
    texts = ["a b a b c", "a b a d", "c", "c a"]
    words = [t.split() for t in texts]
    seen = Counter(tuple(t[i:i + k]) for t in words for k in (1, 2, 3) for i in range(len(t) - k + 1))
    total = sum(map(len, words))

    def score(t):
        runs = [tuple(t[max(0, i - 2):i + 1]) for i in range(len(t))]
        return sum(log10(BACKOFF ** (3 - len(g)) * seen[g] / (seen[g[:-1]] if len(g) > 1 else total)) for g in runs)

    found = {r.doc_id: r.log10_score for r in score_documents(spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], DOCS), order=3).collect()}
    assert found == {k: pytest.approx(score(t)) for k, t in enumerate(words)}


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = train_language_model(docs.where("not out"))
    right = with_language(docs.where("out and lang is not null"), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.96
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "score int, text string")
    assert {(r.lang_pred, r.score) for r in with_language(odd, model).collect()} == {("und", 0.0)}
