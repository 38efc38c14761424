"""The secret scan against plain patterns and planted strings. All keys and passwords are made up for the tests."""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256

from mistgrid.llm.secret_scan import NOVEL, Novelty, find_secrets, frequent_identifiers, with_secrets

COMMON = ["configuration", "request_handler", "connection", "parameters", "application", "authentication", "environment", "production", "settings"]
SCHEMA = "doc_id int, text string, spans string, `row` int, found int"


def plain_spans(text):
    word = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile(rf"""({word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = [(*m.span(), 0, "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), 1, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(*m.span(), 2, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, end, _, kind in sorted(spans, key=lambda s: (s[0], s[2])))


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def test_patterns_equal_plain_expressions():
    draw, novelty = random.Random(3), Novelty(COMMON)
    parts = ["password", "PassWd", "secret", "toKen", "Key", "api_key", "APIKEY", "=", ": ", "' = \"", '"', " ", "abc12", "x/y+z9==", "AKIA", "ABCDEF0123456789", "AKIAB", "deadbeef", "0123456789abcdef", "é", "\n"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert listed(find_secrets(text, novelty)[0]) == plain_spans(text), text


def test_random_strings_are_found_and_ordinary_ones_are_not():
    draw, novelty = random.Random(4), Novelty(COMMON)
    caught = 0
    for _ in range(200):
        key = "".join(draw.choices(string.ascii_letters + string.digits, k=24))
        text = f"{' '.join(draw.choices(COMMON, k=8))} bearer -> <{key}> {' '.join(draw.choices(COMMON, k=8))}"
        caught += (text.index(key), text.index(key) + 24, NOVEL) in find_secrets(text, novelty)[1]
        name = "_".join(draw.choices(COMMON, k=2))
        assert not find_secrets(f"the credential of {name} in {draw.choice(COMMON)}", novelty)[1]
    assert caught >= 190


def test_only_sensitive_surroundings_count():
    key = "Zq8Lw3Xv9Tn4Rb7Yk2Pm"
    assert find_secrets(f"part number {key}", Novelty(COMMON)) == ([], [])
    assert len(find_secrets(f"credential {key}", Novelty(COMMON))[1]) == 1


def test_odd_rows_keep_their_columns(spark):
    """Nulls, empty and long texts, repeated rows and columns with the result's names."""
    long = "word " * 200_000 + "token=abcdef12"
    rows = [(1, None, "old", 1, 2), (2, "", "old", 1, 2), (3, long, "old", 1, 2), (3, long, "old", 1, 2), (None, "secret: hunter22", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = with_secrets(docs, frequent_identifiers(docs)).collect()
    empty = sha256().hexdigest()
    assert [(r["doc_id"], r["n_assign"], r["spans"], r["row"], r["found"]) for r in found] == [
        (1, 0, "", 1, 2), (2, 0, "", 1, 2), (3, 1, "assign:1000000:1000014", 1, 2), (3, 1, "assign:1000000:1000014", 1, 2), (None, 1, "assign:0:16", None, None)]
    assert found[0]["base_sha256"] == found[1]["base_sha256"] == empty
    none = docs.limit(0)
    assert frequent_identifiers(none) == [] and with_secrets(none, []).count() == 0
