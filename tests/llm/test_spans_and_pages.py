"""Segment search and page extraction against all possibilities, and their Spark functions on odd rows.

All addresses and keys below are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import combinations

from mistgrid.llm import html_text, personal_data


def test_best_stretch_is_the_best_of_all():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-3, -1, 1, 2]) for _ in range(rng.randrange(12))]
        start, end = html_text.best_stretch(scores)
        assert sum(scores[start:end]) == max([0, *(sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2))])


def test_decoding_finds_the_best_segmentation():
    rng = random.Random(2)
    text = "key 12ab 9 x=1 word a@b.cd 77"
    tokens = [m.span() for m in personal_data.TOKEN.finditer(text)]
    for _ in range(20):
        model = personal_data.SegmentModel()
        for first in range(len(tokens)):
            for last in range(first, len(tokens)):
                for feature in personal_data.segment_features(text, tokens, first, last):
                    for weights in model.weights.values():
                        weights[feature] = rng.uniform(-1, 1)
        ends = [model.segments(text, tokens, k) for k in range(len(tokens))]

        def total(at):
            return 0.0 if at == 0 else max(total(first) + score for first, _, score, _ in ends[at - 1])

        found = model.decode(text, tokens)
        score = 0.0
        for start, end, kind in found:
            first = next(k for k, t in enumerate(tokens) if t[0] == start)
            last = next(k for k, t in enumerate(tokens) if t[0] < end <= t[1])
            score += next(s for f, name, s, _ in ends[last] if (f, name) == (first, kind))
        assert abs(score - total(len(tokens))) < 1e-9


def test_model_spans_never_overlap_patterns():
    """More than eleven patterns beside each other, and a token far behind a long gap."""
    model = personal_data.SegmentModel()
    for weights in model.weights.values():
        weights["tokens 1"] = 5.0
    text = " ".join(f"+1 555 010 {k:04d}" for k in range(40)) + " " * 900 + "x9y8z7"
    base, every = personal_data.find_personal_data(text, model)
    assert len(base) >= 1 and every[-1][:2] == (len(text) - 6, len(text))
    assert all(a[1] <= b[0] for a, b in zip(every, every[1:]))


def test_personal_data_of_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "b"), (2, "", "c"), (3, "mail a@b.cd now", "d"), (3, "mail a@b.cd now", "d"), (None, "x" * 300_000 + " 1.2.3.4", "e")]
    docs = spark.createDataFrame(rows, "n_ip int, text string, found string")
    got = personal_data.with_personal_data(docs, personal_data.SegmentModel())
    assert sorted((r.found, r.n_email, r.n_ip, r.spans) for r in got.collect()) == [
        ("a", 0, 0, ""), ("b", 0, 0, ""), ("c", 0, 0, ""), ("d", 1, 0, "email:5:11"), ("d", 1, 0, "email:5:11"), ("e", 0, 1, "ip:300001:300008")]
    assert personal_data.with_personal_data(docs.limit(0), personal_data.SegmentModel()).count() == 0


def test_main_text_of_odd_pages(spark):
    """A menu far longer than the article has no say in where the article is."""
    page = "<nav>" + "<li>one two three</li>" * 50 + "</nav><div class=ad>buy this now</div><article><p>Short &amp; sweet.</article><footer>All rights</footer>"
    pages = spark.createDataFrame([(1, page), (1, page), (2, None), (3, ""), (4, "<p")], "text int, html string")
    weights = html_text.train_tag_weights(pages, "text")
    got = html_text.with_main_text(pages, weights, text_out="main")
    assert sorted((r.text, r.main) for r in got.collect()) == [(1, "Short & sweet."), (1, "Short & sweet."), (2, ""), (3, ""), (4, "")]
    assert html_text.with_main_text(pages.limit(0), {}).count() == 0
