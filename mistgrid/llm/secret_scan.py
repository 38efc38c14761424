"""Secrets in text: fixed patterns, and strings that zstandard cannot compress.

Keys and passwords are random, so nothing near them helps to predict them.
The scan takes long strings that follow a word such as "token" or
"credential" and measures how many bytes each adds to the compressed text
around it. The compressor knows the corpus's frequent identifiers from a
dictionary, so names, paths and ordinary words cost little and secrets
cost nearly a byte per character.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("assign", "access", "hex")
NOVEL = "novel"
KINDS = (*PATTERN_KINDS, NOVEL)

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Words that secrets stand near to, in lower case.
SENSITIVE_WORDS = (*ASSIGN_WORDS, "pwd", "passphrase", "credential", "bearer", "private_key", "private key", "access_key", "access key",
                   "auth_", "authorization", "api key", "api-key", "signature", "aws_")
SENSITIVE = re.compile("|".join(map(re.escape, SENSITIVE_WORDS)), re.ASCII | re.IGNORECASE)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{11,}[A-Za-z0-9+/_=-]")
#: Characters between a sensitive word and a candidate, and of context on each side of it.
REACH, CONTEXT = 60, 200

#: Start, end (exclusive, in characters) and kind.
Span = tuple[int, int, str]


def frequent_identifiers(docs: DataFrame, text_col: str = "text", size: int = 6000) -> list[str]:
    """The ``size`` most frequent names of letters and underscores in the whole corpus, most frequent last."""
    names = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit("[A-Za-z_]{4,40}"), F.lit(0))).alias("name"))
    best = names.groupBy("name").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "name").limit(size)
    return [row["name"] for row in best.collect()][::-1]


class Novelty:
    """Measures strings by the compressed bytes that they add to their surroundings."""

    def __init__(self, identifiers: list[str]) -> None:
        known = zstandard.ZstdCompressionDict(" ".join(["password token secret key", *identifiers]).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=False, write_content_size=False)

    def per_character(self, text: str, start: int, end: int) -> float:
        """Bytes per character that ``text[start:end]`` adds to the text on both sides, further copies of it left out."""
        found = text[start:end]
        before, after = text[max(0, start - CONTEXT):start].replace(found, ""), text[end:end + CONTEXT].replace(found, "")
        with_it, without = (len(self.compressor.compress(part.encode())) for part in (before + after + found, before + after))
        return (with_it - without) / len(found)


def find_patterns(text: str, lowered: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then in the order of ``PATTERN_KINDS``."""
    spans = []
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def sensitive_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Long strings without a space that begin at most ``REACH`` characters after a sensitive word."""
    done = 0
    for word in SENSITIVE.finditer(text):
        done = max(done, word.end())
        while near := CANDIDATE.search(text, done, word.end() + REACH + 12):
            whole = CANDIDATE.match(text, near.start())
            yield whole.span()
            done = whole.end()


def find_secrets(text: str, novelty: Novelty, least_novelty: float = 0.75) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans: those and the incompressible strings that overlap none of them."""
    lowered = text.lower()
    base, added = find_patterns(text, lowered), []
    if any(word in lowered for word in SENSITIVE_WORDS):
        ends, furthest = [], 0
        for _, end, _ in base:
            furthest = max(furthest, end)
            ends.append(furthest)
        for start, end in sensitive_candidates(text):
            at = bisect_left(ends, start + 1)
            free = at == len(base) or base[at][0] >= end
            if free and novelty.per_character(text, start, end) >= least_novelty:
                added.append((start, end, NOVEL))
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def with_secrets(docs: DataFrame, identifiers: list[str], text_col: str = "text", least_novelty: float = 0.75) -> DataFrame:
    """``docs`` with ``n_assign, n_access, n_hex, base_sha256, spans``.

    The counts and the hash are of the patterns' spans. ``spans`` lists all as
    ``kind:start:end``, joined by commas, in characters, with the kind ``novel`` for
    strings of at least ``least_novelty`` compressed bytes a character. A null or
    empty text has none. All rows and other columns are kept; columns of these names are replaced.
    """
    names = [*(f"n_{kind}" for kind in PATTERN_KINDS), "base_sha256", "spans"]

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        novelty = Novelty(identifiers)
        for batch in batches:
            rows = []
            for text in batch:
                base, every = find_secrets(text.as_py() or "", novelty, least_novelty)
                rows.append((*(sum(s[2] == kind for s in base) for kind in PATTERN_KINDS), sha256(listed(base).encode()).hexdigest(), listed(every)))
            types = [pa.int64()] * len(PATTERN_KINDS) + [pa.string()] * 2
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(names), types)], names)

    kinds = ", ".join(f"{n} {'long' if n.startswith('n_') else 'string'}" for n in names)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    found = docs.select(F.struct(*others).alias("row"), F.arrow_udf(find, kinds)(F.col(text_col)).alias("found"))
    return found.select("row.*", "found.*")
