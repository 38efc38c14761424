"""Main text of web pages by maximum-scoring subsequence.

A page is a row of texts and tags. Each word has a positive score, each tag a
negative one, and the contiguous stretch with the highest sum is the content:
one linear scan finds it. All scores are learned from labelled pages, those
whose article is marked up. A word scores the share of words after the same tag
that belong to articles, so a long menu can't outweigh a short article. The tags' scores are
corrected wherever the best stretch is not the article (passive-aggressive updates). Adverts, forms and
other parts that are never article text are cut out of the stretch that was
found; they have no say in where it begins and ends.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mistgrid.llm.text import sampled_texts

#: Comments, elements without readable text, tags with quoted attributes, and other markup.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|iframe|svg|select|button)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z!?][^>]*+(?:>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Tags that begin or end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements, and words in class, id or role, that mark what is not article text.
ASIDES = frozenset("nav header footer aside form menu dialog".split())
ASIDE_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies
    disqus footer menu nav navbar navigation newsletter notice popup promo promotion related share sidebar social sponsor sponsored
    subscribe widget""".split())
UNSEEN_TAG = -2.0
LEAST_PENALTY = -0.01
LEAST_WORD = 0.001

#: A piece of a page: its text, or None for a tag; the weight key, for a text that of the words after the tag before it; whether a block ends here; whether it is cut out.
Piece = tuple[str | None, str, bool, bool]


def page_pieces(html: str) -> list[Piece]:
    """The texts and tags of a page in order."""
    pieces: list[Piece] = []
    at, aside, depth, words_key = 0, "", 0, "words"
    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            pieces.append((html[at:mark.start()], words_key, False, bool(aside)))
        at = mark.end()
        name = (mark[3] or "").lower()
        if not name:
            continue
        closing, words = bool(mark[2]), [w for found in NAMES.findall(mark[4] or "") for w in re.split(r"[\s_-]+", "".join(found).lower()) if w]
        if aside and (name == aside or aside == "p" and name in BLOCKS):
            depth += -1 if closing or aside == "p" else 1
            aside = aside if depth else ""
        if not aside and not closing and (name in ASIDES or ASIDE_NAMES.intersection(words)) and (name in BLOCKS or name == "span"):
            aside, depth = name, 1
        if name == "br":
            pieces.append((" ", words_key, False, bool(aside)))
        key = f"{'/' if closing else ''}{name}{'.' + words[0] if words else ''}"
        pieces.append((None, key, name in BLOCKS, bool(aside)))
        words_key = f"words {key}"
    if at < len(html):
        pieces.append((html[at:], words_key, False, bool(aside)))
    return pieces


def piece_scores(pieces: list[Piece], weights: dict[str, float]) -> list[float]:
    return [weights.get(key, UNSEEN_TAG) if text is None else weights.get(key, 1.0) * len(text.split()) for text, key, _, _ in pieces]


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end (exclusive) of the contiguous run with the largest sum; empty if none is positive."""
    best, where, total, start = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, where = total, (start, k + 1)
    return where


def stretch_text(pieces: list[Piece]) -> str:
    """Readable text of the pieces: one line per block, single spaces, character references decoded."""
    blocks, current = [], []
    for text, _, ends, aside in [*pieces, (None, "", True, False)]:
        if text is not None and not aside:
            current.append(unescape(text))
        elif ends and current:
            blocks.append(" ".join("".join(current).split()))
            current = []
    return "\n".join(b for b in blocks if b)


def marked_article(pieces: list[Piece]) -> tuple[int, int] | None:
    """The pieces inside the page's only article element, if it has exactly one."""
    starts = [k for k, p in enumerate(pieces) if p[0] is None and p[1].split(".")[0] == "article"]
    ends = [k for k, p in enumerate(pieces) if p[0] is None and p[1] == "/article"]
    return (starts[0] + 1, ends[0]) if len(starts) == len(ends) == 1 and starts[0] < ends[0] else None


def learn_tag_weights(pages: list[str], rounds: int = 5, margin: float = 5.0) -> dict[str, float]:
    """Tag weights under which the best stretch of each marked page is its article.

    A tag starts with a penalty by how often it stands outside of articles; words
    keep the share of them that stands inside.
    """
    parsed = [(pieces, article) for pieces in map(page_pieces, pages) if (article := marked_article(pieces))]
    inside: Counter[str] = Counter()
    every: Counter[str] = Counter()
    for pieces, (start, end) in parsed:
        for k, (text, key, _, _) in enumerate(pieces):
            n = 1 if text is None else len(text.split())
            every[key] += n
            inside[key] += n if start <= k < end else 0
    shares = {key: inside[key] / n for key, n in every.items() if n}
    weights = {key: max(LEAST_WORD, share) if key.startswith("words") else min(LEAST_PENALTY, UNSEEN_TAG * (1 - share))
               for key, share in shares.items()}
    for _ in range(rounds):
        for pieces, (start, end) in parsed:
            scores = piece_scores(pieces, weights)
            low, high = best_stretch(scores)
            change: dict[str, int] = {}
            for k in {*range(low, high)} ^ {*range(start, end)}:
                if pieces[k][0] is None:
                    change[pieces[k][1]] = change.get(pieces[k][1], 0) + (1 if start <= k < end else -1)
            excess = sum(scores[low:high]) - sum(scores[start:end])
            if excess > 0 and change:
                step = (excess + margin) / max(1, sum(c * c for c in change.values()))
                for key, c in change.items():
                    weights[key] = min(LEAST_PENALTY, weights.get(key, UNSEEN_TAG) + step * c)
    return weights


def train_tag_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = 500) -> dict[str, float]:
    """Weights from ``sample`` pages with a marked article, chosen by a hash of their id."""
    marked = pages.where(F.col(html_col).rlike("(?i)<article")).select(F.col(html_col).alias("text"), F.xxhash64(id_col).alias("order"))
    return learn_tag_weights(sampled_texts(marked, sample))


def with_main_text(pages: DataFrame, weights: dict[str, float], html_col: str = "html", text_out: str = "text") -> DataFrame:
    """``pages`` with the main text, empty if there is none or the page is null or empty.

    Blocks are lines; nothing within the stretch is dropped but the parts that
    are no article text. All rows and other columns are kept; a column named
    ``text_out`` is replaced.
    """
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for html in batch.to_pylist():
                pieces = page_pieces(html or "")
                start, end = best_stretch(piece_scores(pieces, weights))
                texts.append(stretch_text(pieces[start:end]))
            yield pa.array(texts, pa.string())

    return pages.withColumn(text_out, F.arrow_udf(extract, "string")(F.col(html_col)))
