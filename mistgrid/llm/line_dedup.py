"""Fuzzy line deduplication over a whole corpus, in DataFrame operations only.

Lines are brought to a normal form and exact copies fall together by its
hash. Each distinct one gets a few keys, hashes of short passages chosen so
that near copies very likely choose a common one. An edit similarity on the
text decides about lines that share a key. Of each connected group the first
occurrence stays, by document id and then line number.

The text itself moves only for candidates and for the final rewrite of
documents that lose lines; all steps between work on hashes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mistgrid.llm.links import broadcast_if_few
from mistgrid.llm.text import normal_text
from mistgrid.operators.graph import connected_components
from mistgrid.session import Stages

NEWLINE = "\n"
#: Characters of a passage in short and in long lines. Lines between the two bounds have both kinds, so that near copies of unlike length meet.
SHORT_PASSAGE, LONG_PASSAGE = 8, 16
LONG_FROM, SHORT_BELOW = 40, 50
#: A line has one chosen passage for each value of this many bits of their hashes.
KEY_BITS = 4
#: Lines with so few chosen passages also have each alone as a key.
FEW_PASSAGES = 10
#: The keys are matched in so many passes, each over its share of them, so that only a part is on disk at a time.
KEY_PASSES = 4
#: Edits are counted in characters if both lines are shorter than this, else in words.
WORDWISE_FROM = 250


def with_document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_id, _text, text, row``: the keys name a document by its id and its text, ``row`` has all its columns."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("_id"), F.xxhash64(text_col).alias("_text"),
                       F.col(text_col).alias("text"), F.struct("*").alias("row"))


def chosen_passages(line: Column) -> Column:
    """The smallest passage hash for each value of its highest bits, in order.

    A passage starts at a word and has a fixed number of characters. Lines
    that share a part ``s`` of all their passages agree on each chosen one with about that
    probability, wherever in the lines the passages stand.
    """
    def passages(size: int) -> Column:
        return F.regexp_extract_all(F.concat(F.lit(" "), line), F.lit(rf" (?=(.{{{size}}}))"), F.lit(1))

    none = F.array().cast("array<string>")
    both = F.concat(F.when(F.length(line) < SHORT_BELOW, passages(SHORT_PASSAGE)).otherwise(none),
                    F.when(F.length(line) >= LONG_FROM, passages(LONG_PASSAGE)).otherwise(none))
    hashes = F.sort_array(F.transform(both, lambda passage: F.xxhash64(passage)))

    def part(h: Column) -> Column:
        return F.shiftright(h, 64 - KEY_BITS)

    return F.transform(F.array(hashes), lambda h: F.filter(h, lambda x, i: (i == 0) | (part(x) != part(F.get(h, i - 1)))))[0]


def passage_keys(chosen: Column) -> Column:
    """Hashes of each chosen passage with the next one and the one after that.

    So a single common passage makes no candidates, unless a line has few.
    """
    def with_next(step: int) -> Column:
        return F.transform(chosen, lambda x, i: F.when(i >= step, F.xxhash64(x, F.get(chosen, i - step))))

    alone = F.when(F.size(chosen) <= FEW_PASSAGES, chosen).otherwise(F.array().cast("array<long>"))
    return F.filter(F.concat(alone, with_next(1), with_next(2)), lambda x: x.isNotNull())


def line_keys(docs: DataFrame) -> DataFrame:
    """``_id, _text, n, h, length, chosen`` of every line: its number, and its normal form's hash, length and chosen passages."""
    lines = docs.select("_id", "_text", F.posexplode(F.split("text", NEWLINE)).alias("n", "line"))
    normal = lines.select("_id", "_text", "n", normal_text(F.col("line")).alias("line"))
    return normal.select("_id", "_text", "n", F.xxhash64("line").alias("h"), F.length("line").alias("length"), chosen_passages(F.col("line")).alias("chosen"))


def allowed_edits(left: Column, right: Column, least: float) -> Column:
    """How many edits two texts of these lengths may differ in."""
    return F.floor(F.greatest(left, right) * F.lit(1 - least) + F.lit(1e-9)).cast("int")


def edit_similar(left: Column, right: Column, least: float) -> Column:
    """Whether at most a share of ``1 - least`` of the longer text must be edited.

    The cost of the distance grows with the number of edits it may find, so
    a few are tried first: most near copies differ in a word or two.
    """
    allowed = allowed_edits(F.length(left), F.length(right), least)
    within = [F.call_function("levenshtein", left, right, F.shiftright(allowed, k)) >= 0 for k in (5, 3, 0)]
    return (F.abs(F.length(left) - F.length(right)) <= allowed) & (within[0] | within[1] | within[2])


def with_edit_forms(texts: DataFrame, least: float) -> DataFrame:
    """``id, line, words``: short lines as they are, and long ones with a single character for each word.

    Comparing long lines by words takes a fraction of the time. A word's
    character follows from its hash; one in 20,000 passes for another. Lines
    that may meet both longer and shorter ones have both forms.
    """
    letters = F.transform(F.split("line", " "), lambda word: F.format_string("%c", (F.pmod(F.xxhash64(word), F.lit(20_000)) + 0x4E00).cast("int")))
    size = F.length("line")
    return texts.select("id", F.when(size < WORDWISE_FROM, F.col("line")).alias("line"), F.when(size >= WORDWISE_FROM * least - 1, F.array_join(letters, "")).alias("words"))


def line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, line`` for the lines in ``wanted``, which has their ``id`` and place ``at``."""
    per_doc = wanted.groupBy("at._id", "at._text").agg(F.collect_list(F.struct("id", "at.n")).alias("wants"))
    found = (docs.select("_id", "_text", F.split("text", NEWLINE).alias("lines"))
             .join(broadcast_if_few(per_doc), ["_id", "_text"])
             .select("lines", F.explode("wants").alias("want")))
    return found.select("want.id", normal_text(F.get("lines", F.col("want.n"))).alias("line")).dropDuplicates(["id"])


def shared_keys(distinct: DataFrame, share: int) -> DataFrame:
    """``key, id, length, hub, hub_length``: lines that share a key, with the most copied one under it, for one share of the keys."""
    own = F.filter(passage_keys(F.col("chosen")), lambda key: F.pmod(key, F.lit(KEY_PASSES)) == share)
    members = distinct.select(F.explode(own).alias("key"), F.struct((-F.col("copies")).alias("rank"), "id", "length").alias("line"))
    same_key = Window.partitionBy("key")
    return (members.select("key", "line", F.min("line").over(same_key).alias("hub"), F.count(F.lit(1)).over(same_key).alias("n")).where("n > 1")
            .select("key", "line.id", "line.length", F.col("hub.id").alias("hub"), F.col("hub.length").alias("hub_length")))


def similar_groups(docs: DataFrame, distinct: DataFrame, least: float, stages: Stages) -> DataFrame:
    """``id, component`` of the lines that share a key with another, grouped by edit similarity.

    Under each key all lines are first compared with the one that has most
    copies, the hub: variants are mostly made from a common original. Other
    pairs are compared only if that left them in different groups, so a
    dense group of variants never lists its pairs.
    """
    shared = reduce(DataFrame.unionByName, [stages.keep(shared_keys(distinct, share), f"shared_keys_{share}") for share in range(KEY_PASSES)])
    candidates = shared.select("id").distinct()
    texts = stages.keep(with_edit_forms(line_texts(docs, distinct.select("id", "at").join(candidates, "id")), least), "candidate_texts")

    def near_length(left: str, right: str) -> Column:
        return F.abs(F.col(left) - F.col(right)) <= allowed_edits(F.col(left), F.col(right), least)

    def similar(pairs: DataFrame) -> DataFrame:
        both = (pairs.distinct().join(texts.select(F.col("id").alias("src"), F.struct("line", "words").alias("left")), "src")
                .join(texts.select(F.col("id").alias("dst"), F.struct("line", "words").alias("right")), "dst"))
        short = F.col("left.line").isNotNull() & F.col("right.line").isNotNull()
        forms = [F.when(short, F.col(f"{side}.line")).otherwise(F.col(f"{side}.words")) for side in ("left", "right")]
        return both.where(edit_similar(*forms, least)).select("src", "dst")

    others = shared.where(F.col("id") != F.col("hub"))
    to_hub = stages.keep(similar(others.where(near_length("length", "hub_length")).select(F.col("id").alias("src"), F.col("hub").alias("dst"))), "hub_links")
    grouped = stages.keep(others.join(connected_components(candidates, to_hub, stages=stages, name="hub_groups"), "id")
                          .select("key", "id", "length", "component"), "grouped_keys")
    mixed = grouped.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("key")
    left = grouped.join(mixed, "key").select("key", F.col("id").alias("src"), F.col("length").alias("left_length"), F.col("component").alias("group"))
    right = grouped.select("key", F.col("id").alias("dst"), F.col("length").alias("right_length"), F.col("component").alias("other_group"))
    rest = left.join(right, "key").where((F.col("group") < F.col("other_group")) & near_length("left_length", "right_length"))
    links = to_hub.unionByName(similar(rest.select("src", "dst")))
    return connected_components(candidates, links, stages=stages, name="line_groups")


def without_lines(lines: Column, gone: Column) -> Column:
    """The array ``lines`` without the positions in ``gone``, in time proportional to both."""
    bounds = F.concat(F.array(F.lit(-1)), F.array_sort(gone), F.array(F.size(lines)))
    return F.flatten(F.transform(
        F.arrays_zip(F.slice(bounds, F.lit(1), F.size(bounds) - 1).alias("a"), F.slice(bounds, F.lit(2), F.size(bounds) - 1).alias("b")),
        lambda run: F.slice(lines, run["a"] + 2, run["b"] - run["a"] - 1)))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                least_similarity: float = 0.8, stages: Stages | None = None) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``n_lines``, ``n_removed``.

    Two lines are one if their normal forms (lower-case letters and digits)
    are equal, or if they share a passage key and their edit similarity is at
    least ``least_similarity``, counted in words for lines of ``WORDWISE_FROM`` characters and more. The first occurrence of a connected group stays. Lines without a letter or
    digit are layout and always stay.

    A null text stays null with no lines; an empty one is a single blank
    line. A row that repeats with the same id and text counts as the same
    document and gets the same result each time. Null ids sort as 0. Other
    columns are kept, but ``n_lines`` and ``n_removed`` are replaced.
    """
    stages = stages or Stages(docs.sparkSession)
    keyed = with_document_key(docs, id_col, text_col)
    with_keys = stages.keep(line_keys(keyed), "keyed_lines").where(F.col("h") != F.xxhash64(F.lit("")))
    distinct = stages.keep(with_keys.groupBy(F.col("h").alias("id")).agg(
        F.any_value("chosen").alias("chosen"), F.any_value("length").alias("length"), F.min(F.struct("_id", "n", "_text")).alias("at"),
        F.count(F.lit(1)).alias("copies")), "distinct_lines")
    lines = stages.keep(with_keys.select("_id", "_text", "n", "h"), "lines")
    stages.discard("keyed_lines")

    groups = similar_groups(keyed, distinct, least_similarity, stages)
    first = first_of_groups(distinct, groups)
    gone = (lines.select("_id", "_text", "n", F.col("h").alias("id")).join(first, "id")
            .where(F.struct("_id", "n", "_text") != F.col("first"))
            .groupBy("_id", "_text").agg(F.collect_set("n").alias("_gone")))
    gone = broadcast_if_few(stages.keep(gone, "removed_lines"))
    split = F.split("text", NEWLINE)
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(without_lines(split, F.col("_gone")), NEWLINE))
    kept = [text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    return keyed.join(gone, ["_id", "_text"], "left").select(
        *kept, F.coalesce(F.size(split), F.lit(0)).alias("n_lines"), F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))


def first_of_groups(distinct: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, first`` for the lines that occur more than once, themselves or in their group."""
    grouped = distinct.join(groups, "id", "left").select("id", "at", "copies", F.coalesce("component", "id").alias("component"))
    total = grouped.groupBy("component").agg(F.min("at").alias("first"), F.sum("copies").alias("occurrences"))
    return grouped.select("id", "component").join(total.where(F.col("occurrences") > 1), "component").select("id", "first")
