"""Stupid-backoff language-model scores of documents, computed relationally.

The model is a table of n-gram counts over the whole corpus. A word scores
``count(context word) / count(context)``, with up to ``order - 1`` words
before it as context. All n-grams of the documents are in the table, so only
the first words of a text, whose context is shorter, are backed off.

The logarithm of a score is a difference of two counts' logarithms. So each
n-gram of a document adds its own, takes it away as the next word's context,
or both, and one join with the counts gives all sums.
"""

from __future__ import annotations

from functools import reduce
from math import log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mistgrid.llm.text import normal_text
from mistgrid.session import Stages

BACKOFF = 0.4


def normal_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_doc, text``: the words of every document that has any, with one space between."""
    normal = docs.select(F.xxhash64(id_col, text_col).alias("_doc"), normal_text(F.col(text_col)).alias("text"))
    return normal.where("text != ''")


def document_ngrams(words: DataFrame, order: int) -> DataFrame:
    """``_doc, gram, sign``: a 64-bit hash of every run of up to ``order`` words of each document.

    ``sign`` is 1 for the longest run that ends at a word, -1 for the next
    word's context and 0 for what is both or neither.
    """
    each = words.select("_doc", "words", F.posexplode("words").alias("i", "word"))
    size, end = F.size("words"), F.col("i") + 1

    def run(k: int) -> Column:
        scored = (F.least(end, F.lit(order)) == k).cast("int")
        context = ((end < size) & (F.least(end, F.lit(order - 1)) == k)).cast("int")
        gram = F.xxhash64(F.lit(k), *[F.get("words", end - back) for back in range(k, 0, -1)])
        return F.when(end >= k, F.struct(gram.alias("gram"), (scored - context).alias("sign")))

    runs = each.select("_doc", F.explode(F.array(*[run(k) for k in range(1, order + 1)])).alias("run"))
    return runs.where("run is not null").select("_doc", "run.gram", "run.sign")


def start_scores(words: DataFrame, order: int) -> DataFrame:
    """``_doc, n_words, log10_score``: what backing off the first words adds, and the first one's share of all words."""
    total = words.agg(F.sum(F.size("words"))).first()[0] or 1
    short = F.least(F.size("words"), F.lit(order - 1))
    steps = short * (order - 1) - short * (short - 1) / 2
    return words.select("_doc", F.size("words").cast("long").alias("n_words"), (steps * log10(BACKOFF) - log10(total)).alias("log10_score"))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 2,
                    passes: int = 4, stages: Stages | None = None) -> DataFrame:
    """One row per document: ``id_col, n_words, log10_score, mean_log10``.

    ``log10_score`` is the sum over its words, ``mean_log10`` their mean: the
    nearer to zero, the more the text is like the corpus. Every run of up to
    ``order`` (at least 2) words is in the model, also one seen once. A null, empty or wordless text has no words, sum 0 and a null mean. Rows that repeat are
    all returned, with equal scores; other columns are ignored.

    The n-grams of the documents meet the counts in ``passes`` passes, each
    over its own share of the hashes. Only one pass's shuffle is on disk at a
    time; the result does not depend on their number.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    stages = stages or Stages(docs.sparkSession)
    words = stages.keep(normal_texts(docs, id_col, text_col), "normal_texts").select("_doc", F.split("text", " ").alias("words"))
    grams = document_ngrams(words, order)
    counts = stages.keep(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")), "gram_counts")
    copies = docs.groupBy(F.xxhash64(id_col, text_col).alias("_doc")).agg(F.min(id_col).alias("_id"), F.count(F.lit(1)).alias("copies"))

    def partial_scores(share: int) -> DataFrame:
        in_share = F.pmod(F.xxhash64("gram"), F.lit(passes)) == share
        return (grams.where(in_share & (F.col("sign") != 0)).join(counts.where(in_share), "gram").groupBy("_doc")
                .agg(F.lit(0).cast("long").alias("n_words"), F.sum(F.col("sign") * F.log10("n")).alias("log10_score")))

    parts = [stages.keep(partial_scores(share), f"scores_{share}") for share in range(passes)]
    scores = reduce(DataFrame.unionByName, parts, start_scores(words, order)).groupBy("_doc").agg(
        F.sum("n_words").alias("n_words"), F.sum("log10_score").alias("log10_score"))
    every = copies.join(scores, "_doc", "left").select(
        F.col("_id").alias(id_col), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"), "copies",
        F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("log10_score", F.lit(0.0)).alias("log10_score"))
    each = every.withColumns({"n_words": (F.col("n_words") / F.col("copies")).cast("long"), "log10_score": F.col("log10_score") / F.col("copies")})
    return each.select(id_col, "n_words", "log10_score", F.when(F.col("n_words") > 0, F.col("log10_score") / F.col("n_words")).alias("mean_log10"))
