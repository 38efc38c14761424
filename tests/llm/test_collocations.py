"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from mistgrid.llm import collocations as mining

SCHEMA = "doc_id int, lang string, text string, n long, phrase string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted_plainly(docs, least, top, longest=3):
    counts, words = defaultdict(Counter), Counter()
    for _, lang, text, *_ in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(run)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(run[i:i + k]) for i in range(len(run) - k + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            around = max((b for q, b in candidates.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))), default=0)
            if 100 * around < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(rows)


def sentences(count, seed):
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(30)] + ["Éa", "New", "York", "City"]
    return [" ".join(draw.choices(vocabulary, weights=[60 // (k + 1) + 1 for k in range(34)], k=draw.randint(0, 40))) + draw.choice([".", "\n", ""])
            + " New York City," * (draw.random() < 0.2) for _ in range(count)]


@pytest.mark.parametrize(("longest", "block", "share"), [(3, 250_000, 0.1), (3, 50, 0.0), (4, 50, 0.5)])
def test_equals_a_plain_count(spark, monkeypatch, longest, block, share):
    """Also with blocks shorter than a text, and with a sample that proposes nothing."""
    monkeypatch.setattr(mining, "BLOCK_WORDS", block)
    docs = [(i, ("en", "de", None)[i % 3], text, 0, "x") for i, text in enumerate(sentences(150, 5))]
    docs += [(900, "en", None, 0, "x"), (901, "en", "", 0, "x"), (902, "en", "  \t ", 0, None), *docs[:5]]
    found = mining.collocations(spark.createDataFrame(docs, SCHEMA), least_count=4, longest=longest, top=40, sample_share=share)
    assert sorted(map(tuple, found.collect())) == counted_plainly(docs, 4, 40, longest)


def test_no_documents(spark):
    assert mining.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", "a", 6 * 10**12), ("en", "b", 7 * 10**12), ("en", "a b", 5 * 10**12)], "lang string, phrase string, n long")
    cut = mining.weakest_cuts(counts.where("phrase = 'a b'").withColumnRenamed("n", "a"), counts).first()
    assert cut["score"] == 1_000_000 * 25 // 42
