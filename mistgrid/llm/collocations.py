"""Collocations of a corpus, mined with Toivonen's sampling algorithm.

A sample of the documents proposes phrases. One pass over the whole corpus
then counts, exactly, the proposed phrases and their negative border: the
phrases that were not proposed although everything inside them was. If a
border phrase turns out frequent, phrases around it may be frequent too; it
joins the proposed ones and a further pass counts what that adds. When no
border phrase is frequent any more, no frequent phrase is missing.

The proposed phrases travel to the tasks as a bit map of fixed size. A phrase
that is in it by chance is counted needlessly, and nothing else follows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mistgrid.session import Stages

#: Lower-cases A-Z and makes every mark that ends a piece a line feed.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
#: Words that a task holds at a time.
BLOCK_WORDS = 250_000
#: The map of proposed phrases has 2 ** MAP_POWER bits.
MAP_POWER = 26
#: An odd number that chains the hashes of a phrase's words.
CHAIN = 0x9E3779B97F4A7C15
#: Parts of a language that are ranked on their own before the final ranking.
RANKED_PARTS = 32


def word_blocks(texts: Iterable[str | None], longest: int) -> Iterator[list[bytes | None]]:
    """The words of ``texts`` in order, with None after each piece, in blocks of bounded size.

    A block's last ``longest - 1`` entries are the next one's first, so that
    each phrase lies in the block where it starts.
    """
    words: list[bytes | None] = []
    for text in texts:
        for piece in (text or "").encode().translate(FOLDED).split(b"\n"):
            words += piece.split()
            words.append(None)
        full = range(0, len(words) - BLOCK_WORDS - longest, BLOCK_WORDS)
        for at in full:
            yield words[at:at + BLOCK_WORDS + longest - 1]
        del words[:len(full) * BLOCK_WORDS]
    yield words + [None] * (longest - 1)


def phrase_place(phrase: str) -> int:
    """The phrase's bit in the map: the top bits of its words' chained hashes."""
    place = 0
    for word in phrase.encode().split(b" "):
        place = (place * CHAIN + xxhash.xxh64_intdigest(word)) % (1 << 64)
    return place >> (64 - MAP_POWER)


def phrase_map(phrases: DataFrame) -> np.ndarray:
    """The column ``phrase`` as a bit map, in 64-bit numbers: ``1 << (MAP_POWER - 6)`` at most reach the driver."""
    place = phrases.select(F.udf(phrase_place, "long")("phrase").alias("place"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))
    found = place.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_POWER - 6), np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def in_map(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Which phrases are in the map, by their chained hashes; all, if there is none."""
    if bits is None:
        return np.ones(len(hashes), bool)
    places = (hashes >> np.uint64(64 - MAP_POWER)).astype(np.int64)
    return (bits[places >> 6] >> (places & 63) & 1).astype(bool)


def run_keys(ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of ``size`` ids that starts in ``at``: the same for equal runs only."""
    key, base = ids[at], int(ids.max(initial=0)) + 1
    for k in range(1, size):
        if key.size and int(key.max()) >= (1 << 62) // base:
            key = np.unique(key, return_inverse=True)[1]
        key = key * base + ids[at + k]
    return key


def block_counts(words: list[bytes | None], longest: int, proposed: np.ndarray | None, before: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Phrases of a block whose inner phrases are all proposed, whether they are themselves, and their counts.

    With ``before``, the map of an earlier pass, only those that it did not count.
    """
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    names = pa.array(numbers, pa.binary())
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    of_words = np.array([xxhash.xxh64_intdigest(word or b"") for word in numbers], np.uint64)[ids]
    starts, hashes = len(words) - longest + 1, of_words
    inside = ids != numbers.get(None, -1)
    inside_before = inside & (before is not None)
    for size in range(1, longest + 1):
        at = np.flatnonzero((inside & ~inside_before)[:starts])
        _, first, n = np.unique(run_keys(ids, at, size), return_index=True, return_counts=True)
        first = at[first]
        phrases = pc.binary_join_element_wise(*(names.take(pa.array(ids[first + k])) for k in range(size)), b" ")
        yield phrases, in_map(proposed if size < longest else None, hashes[first]), n
        if size < longest:
            inside, inside_before = inside & in_map(proposed, hashes), inside_before & in_map(before, hashes)
            inside, inside_before = inside[:-1] & inside[1:], inside_before[:-1] & inside_before[1:]
            hashes = hashes[:-1] * np.uint64(CHAIN) + of_words[size:]


def count_phrases(texts: DataFrame, longest: int, proposed: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, proposed, n`` over all of ``texts``; a null phrase has the language's number of words."""
    maps = texts.sparkSession.sparkContext.broadcast((proposed, before))
    names = ["lang", "phrase", "proposed", "n"]

    def table(lang: str, phrases: pa.Array, known: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(n)), phrases.cast(pa.string()), pa.array(known), pa.array(n, pa.int64())], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for lang in dict.fromkeys(langs):
                own = (text.as_py() for text, its in zip(batch["text"], langs) if its == lang)
                for words in word_blocks(own, longest):
                    for found in block_counts(words, longest, *maps.value):
                        yield table(lang, *found)
                    if before is None:
                        total = sum(word is not None for word in words[:len(words) - longest + 1])
                        yield table(lang, pa.nulls(1), np.array([True]), np.array([total]))

    counted = texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, proposed boolean, n long")
    return counted.groupBy(*names[:3]).agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, least_count: int, longest: int, sample_share: float, stages: Stages) -> DataFrame:
    """``lang, phrase, n`` of every phrase of up to ``longest`` words that occurs at least ``least_count`` times, and the null phrases."""
    in_sample = F.pmod(F.xxhash64("text"), F.lit(1000)) < round(1000 * sample_share)
    lowered = max(2, int(least_count * sample_share / 2))
    sample = count_phrases(texts.where(in_sample), longest - 1).where((F.col("n") >= lowered) & F.col("phrase").isNotNull())
    proposed, before, passes = phrase_map(sample), None, []
    while True:
        found = count_phrases(texts, longest, proposed, before).where((F.col("n") >= least_count) | F.col("phrase").isNull())
        passes.append(stages.keep(found, f"phrases_{len(passes)}"))
        missed = passes[-1].where(~F.col("proposed"))
        if missed.isEmpty():
            return reduce(DataFrame.unionByName, passes).select("lang", "phrase", "n")
        before, proposed = proposed, proposed | phrase_map(missed)


def part(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def weakest_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the cut that scores lowest."""
    words, k = F.split("phrase", " "), F.col("k")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.withColumns({"first": part(words, F.lit(1), k), "rest": part(words, k + 1, F.size(words) - k)})
    both = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    score = F.expr("(CAST(a AS DECIMAL(19, 0)) * a * 1000000) DIV (CAST(l AS DECIMAL(19, 0)) * r)")
    weakest = both.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def longest_around(candidates: DataFrame) -> DataFrame:
    """``lang, phrase, around``: the count of the most frequent candidate that has the phrase inside."""
    words, k, size = F.split("phrase", " "), F.col("k"), F.col("size")
    sizes = candidates.where(F.size(words) > 2).select("lang", "phrase", "a", F.explode(F.sequence(F.lit(2), F.size(words) - 1)).alias("size"))
    inner = sizes.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.size(words) - size + 1)).alias("k"))
    return inner.groupBy("lang", part(words, k, size).alias("phrase")).agg(F.max("a").alias("around"))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least_count: int = 10, longest: int = 3,
                 absorbed_percent: int = 50, top: int = 2000, sample_share: float = 0.1, stages: Stages | None = None) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most, against how often they occur at all.

    Words are what spaces and tabs separate, with A-Z in lower case; a phrase
    never spans ``.,;:!?`` or a line end. Phrases of 2 to ``longest`` words that
    occur at least ``least_count`` times are candidates. Cut in two, a
    candidate of count ``a`` scores ``a * a / (l * r)`` in millionths, rounded
    down, where ``l`` and ``r`` are the counts of the parts; its weakest cut
    decides. A candidate goes if a longer one that holds it occurs at least
    ``absorbed_percent`` per cent as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of words
    of the language. Ties go to the more frequent and then to the first in byte
    order. A null language is ``und``, a null or empty text has no words,
    repeated rows count each time and other columns are ignored. ``sample_share`` changes the work, never the result.
    """
    stages = stages or Stages(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = frequent_phrases(texts, least_count, longest, sample_share, stages)
    totals = counts.where("phrase IS NULL").select("lang", F.col("n").alias("n_words"))
    phrases = counts.where("phrase IS NOT NULL")
    candidates = phrases.where(F.col("phrase").contains(" ")).withColumnRenamed("n", "a")
    kept = (weakest_cuts(candidates, phrases).join(longest_around(candidates), ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < absorbed_percent * F.col("a"))))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
