"""Shared text expressions: normal form and word shingles.

Everything here is a column expression or a DataFrame step that stays in
generated code: a text is split once, ``explode`` gives one row per word or
shingle, and only integers leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normal_text(text: Column) -> Column:
    """Lower-case words of letters and digits with one space between; empty for null."""
    return F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def explode_shingles(df: DataFrame, keep: list[str], words: str, size: int, out: str = "shingle") -> DataFrame:
    """One row per run of ``size`` words of the array ``words``, repeats included.

    A text with fewer words gives its whole sequence as one shingle. The
    array of an empty text holds one empty word and gives no row.
    """
    last = F.greatest(F.size(words) - size, F.lit(0))
    starts = df.select(*keep, words, F.explode(F.sequence(F.lit(0), last)).alias("_i"))
    run = F.concat_ws(" ", *[F.get(F.col(words), F.col("_i") + k) for k in range(size)])
    return starts.where(F.get(F.col(words), F.col("_i")) != "").select(*keep, run.alias(out))


def sampled_texts(texts: DataFrame, sample: int) -> list[str]:
    """The ``sample`` values of ``text`` with the smallest ``order``, a hash of their row's id.

    The rows are chosen by ``order`` alone. Only their own texts are then moved, not
    the best candidates of every task.
    """
    chosen = texts.select("order").orderBy("order").limit(sample).distinct()
    rows = texts.join(F.broadcast(chosen), "order", "left_semi").orderBy("order", F.xxhash64("text")).limit(sample)
    return [row.text for row in rows.toLocalIterator()]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
