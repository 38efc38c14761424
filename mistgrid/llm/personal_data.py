"""Personal data in text: exact patterns, and a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The
random field adds what has no fixed form, such as keys and passwords. It cuts
a stretch of tokens into segments and scores each whole segment for each
kind, so that length, check digits or the mix of characters of the entire
span count; dynamic programming over segments of bounded length chooses
boundaries and kinds together.

A segment can only be personal data if it has a digit, ``@`` or ``=``. All
other tokens score zero on their own, so the best segmentation of a text is
that of its short stretches around such tokens, and only these are decoded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mistgrid.llm.text import free_name, sampled_texts

PATTERN_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
KINDS = (*PATTERN_KINDS, SECRET)
OTHER = "other"
#: Most tokens of one segment.
MOST_TOKENS = 5

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
TRIGGER = re.compile(r"[0-9@=]")
SPACE = re.compile(r"\s")
TOKEN = re.compile(r"\S+")
#: Forms of secrets that the training sample is labelled by: access key ids, passwords and tokens.
KNOWN_SECRET = re.compile(r"""\bAKIA[0-9A-Z]{16}\b|\bpassword=\S+|\btoken = "[0-9a-f]+\"""")

#: Start, end (exclusive, in characters) and kind.
Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = "0246813579"
    return sum(int(d) for d in digits[-1::-2]) % 10 == -sum(int(doubled[int(d)]) for d in digits[-2::-2]) % 10


def find_emails(text: str) -> Iterator[Span]:
    """Addresses by their ``@``, which costs nothing in texts without one."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end(), "email"
            done = domain.end()
        else:
            done = max(done, at)
        at = text.find("@", max(done, at + 1))


def find_patterns(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then in the order of ``PATTERN_KINDS``."""
    spans = list(find_emails(text))
    spans += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = NOT_DIGIT.sub("", m[0])
            if low <= len(digits) <= high and (kind == "phone" or passes_luhn(digits)):
                spans.append((*m.span(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of token spans that may hold personal data, with a token of context on both sides."""
    run: list[tuple[int, int]] = []
    for start, end in trigger_tokens(text):
        before = previous_token(text, start)
        if run and before and before[0] > run[-1][1]:
            yield with_next_token(text, run)
            run = []
        if before and (not run or before[0] >= run[-1][1]) and before != (run[-1] if run else None):
            run.append(before)
        run.append((start, end))
    if run:
        yield with_next_token(text, run)


def trigger_tokens(text: str) -> Iterator[tuple[int, int]]:
    mark = TRIGGER.search(text)
    while mark:
        start = mark.start()
        while start and not text[start - 1].isspace():
            start -= 1
        space = SPACE.search(text, mark.end())
        end = space.start() if space else len(text)
        yield start, end
        mark = TRIGGER.search(text, end)


def previous_token(text: str, start: int) -> tuple[int, int] | None:
    end = start
    while end and text[end - 1].isspace():
        end -= 1
    begin = end
    while begin and not text[begin - 1].isspace():
        begin -= 1
    return (begin, end) if begin < end else None


def with_next_token(text: str, run: list[tuple[int, int]]) -> list[tuple[int, int]]:
    after = TOKEN.search(text, run[-1][1])
    return [*run, after.span()] if after else run


def segment_features(text: str, tokens: list[tuple[int, int]], first: int, last: int) -> list[str]:
    """Features of the whole segment of tokens ``first`` to ``last`` (inclusive)."""
    span = text[tokens[first][0]:tokens[last][1]].strip(".,;:!?'\"")
    digits = NOT_DIGIT.sub("", span)
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]", "a", span)))
    turns = len(re.findall(r"[0-9](?=[^\W\d_])|[^\W\d_](?=[0-9])", span))
    return [f"tokens {last - first + 1}", f"digits {min(len(digits), 20)}", f"length {min(len(span) // 4, 10)}", f"shape {shape[:12]}",
            f"turns {min(turns, 6)}", f"mixed {turns > 3 and len(span) > 12}", f"equals {'=' in span[1:-1]} {len(digits) > 3}",
            f"address {'@' in span and DOMAIN.match(span, span.index('@') + 1) is not None}", f"check {len(digits) > 13 and passes_luhn(digits)}",
            f"clean edges {TRIGGER.search(text, *tokens[first]) is not None} {TRIGGER.search(text, *tokens[last]) is not None}"]


class SegmentModel:
    """Weights by kind and feature; a single token of kind ``OTHER`` scores zero."""

    def __init__(self) -> None:
        self.weights: dict[str, dict[str, float]] = {kind: defaultdict(float) for kind in KINDS}

    def segments(self, text: str, tokens: list[tuple[int, int]], last: int) -> list[tuple[int, str, float, list[str]]]:
        """The possible segments that end with token ``last``: first token, kind, score and features."""
        ending: list[tuple[int, str, float, list[str]]] = [(last, OTHER, 0.0, [])]
        for first in range(max(0, last - MOST_TOKENS + 1), last + 1):
            if TRIGGER.search(text, tokens[first][0], tokens[last][1]):
                found = segment_features(text, tokens, first, last)
                ending += [(first, kind, sum(w.get(f, 0.0) for f in found) - 1.0, found) for kind, w in self.weights.items()]
        return ending

    def decode(self, text: str, tokens: list[tuple[int, int]]) -> list[Span]:
        """The best segmentation's spans, without closing punctuation."""
        best, back = [0.0], [(0, OTHER)]
        for last in range(len(tokens)):
            score, first, kind = max((best[first] + score, first, kind) for first, kind, score, _ in self.segments(text, tokens, last))
            best.append(score)
            back.append((first, kind))
        spans, at = [], len(tokens)
        while at:
            first, kind = back[at]
            if kind != OTHER:
                start, end = tokens[first][0], tokens[at - 1][1]
                spans.append((start, start + len(text[start:end].rstrip(".,;:!?")), kind))
            at = first
        return spans[::-1]

    def learn(self, text: str, tokens: list[tuple[int, int]], gold: set[tuple[int, int, str]], rate: float) -> None:
        """One gradient step on the log-likelihood of the segmentation ``gold`` (first and last token, kind)."""
        n = len(tokens)
        ends = [[], *(self.segments(text, tokens, last) for last in range(n))]
        ahead, behind = [0.0] * (n + 1), [0.0] + [float("-inf")] * n
        for end in range(1, n + 1):
            behind[end] = log_sum([behind[first] + score for first, _, score, _ in ends[end]])
        ahead = [float("-inf")] * n + [0.0]
        for end in range(n, 0, -1):
            for first, _, score, _ in ends[end]:
                ahead[first] = log_sum([ahead[first], ahead[end] + score])
        for end in range(1, n + 1):
            for first, kind, score, found in ends[end]:
                if kind != OTHER:
                    step = rate * (((first, end - 1, kind) in gold) - exp(behind[first] + score + ahead[end] - behind[n]))
                    if abs(step) > 1e-5:
                        for f in found:
                            self.weights[kind][f] += step


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top if top == float("-inf") else top + log(sum(exp(v - top) for v in values))


def train_segment_model(texts: list[str], rounds: int = 4, rate: float = 0.2) -> SegmentModel:
    """A model that learns each kind's form from the spans of the patterns and of known secrets."""
    model, cases = SegmentModel(), []
    for text in texts:
        spans = find_patterns(text) + [(*m.span(), SECRET) for m in KNOWN_SECRET.finditer(text)]
        for tokens in stretches(text):
            gold = set()
            for start, end, kind in spans:
                inside = [k for k, (a, b) in enumerate(tokens) if a < end and b > start]
                if inside and len(inside) <= MOST_TOKENS:
                    gold.add((inside[0], inside[-1], kind))
            cases.append((text, tokens, gold))
    for k in range(rounds):
        for case in cases:
            model.learn(*case, rate / (k + 1))
    return model


def sample_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 1500, longest: int = 20_000) -> list[str]:
    """Texts to learn from: ``sample`` documents with a digit, not over ``longest`` characters, by a hash of their id."""
    some = docs.where(F.col(text_col).rlike("[0-9]") & (F.length(text_col) <= longest))
    some = some.select(F.col(text_col).alias("text"), F.xxhash64(id_col).alias("order"))
    return sampled_texts(some, sample)


def find_personal_data(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans: those and the model's that overlap none of them."""
    base = find_patterns(text)
    covered: list[list[int]] = []
    for start, end, _ in base:
        if covered and start < covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    added, at = [], 0
    for span in (s for tokens in stretches(text) for s in model.decode(text, tokens)):
        while at < len(covered) and covered[at][1] <= span[0]:
            at += 1
        if (at == len(covered) or covered[at][0] >= span[1]) and (not added or added[-1][1] <= span[0]):
            added.append(span)
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def with_personal_data(docs: DataFrame, model: SegmentModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    The counts and the hash are of the patterns' spans, ``spans`` lists all
    as ``kind:start:end``, joined by commas, in characters. A null or empty
    text has none. All rows and other columns are kept; columns of these
    names are replaced.
    """
    weights = {kind: dict(w) for kind, w in model.weights.items()}
    names = [*(f"n_{kind}" for kind in PATTERN_KINDS), "base_sha256", "spans"]

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = SegmentModel()
        known.weights = weights
        for batch in batches:
            rows = []
            for text in batch.to_pylist():
                base, every = find_personal_data(text or "", known)
                counts = [sum(s[2] == kind for s in base) for kind in PATTERN_KINDS]
                rows.append((*counts, sha256(listed(base).encode()).hexdigest(), listed(every)))
            types = [pa.int64()] * len(PATTERN_KINDS) + [pa.string()] * 2
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    kind = ", ".join(f"{n} {'long' if n.startswith('n_') else 'string'}" for n in names)
    spare = free_name(docs, "found")
    found = docs.withColumn(spare, F.arrow_udf(find, kind)(F.col(text_col)))
    return found.withColumns({n: F.col(f"{spare}.{n}") for n in names}).drop(spare)
