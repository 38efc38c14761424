"""Cheapest repair of conversations, however long, by a parallel Viterbi search.

A sound conversation may begin with a system turn, then user and assistant
take turns, and the assistant has the last word. A repair keeps turns, gives
them another role, deletes or inserts some. The cheapest one follows from
the costs of repairing the rest of the conversation after each turn, which
depend on the last role so far and are worked out from the end.

Long conversations are cut into chunks. Each starts from a guess of the
costs behind it. What a chunk passes on soon depends on that guess only by a constant added
to all costs, which changes no decision. So chunks whose guess
was off by more are run again with their neighbour's result, until none is.
The edits are then traced forwards in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mistgrid.session import Stages

SPACES = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Role initials of turns that may follow each other.
SOUND_PAIRS = ("su", "ua", "au")
#: The last role so far: none, system, user or assistant.
STATES = "-sua"
#: For each state, the state after an inserted or changed turn.
NEXT = (2, 2, 3, 2)
#: Costs at the end of a conversation: a lone system turn lacks two turns, a user turn an answer.
END = [0, 2 * INSERT_COST, INSERT_COST, 0]
#: A chunk has at most 2 ** CHUNK_BITS turns.
CHUNK_BITS = 16
LAST = (1 << 63) - 1


def ordered_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Distinct turns in a global order: ``conv, turn, role, text, copies, fault, cut_off, order``.

    Equal rows of one turn are one with their number in ``copies``. ``fault`` is
    the first of blank, duplicate and truncated that holds. The result must be
    written before it is used twice, because ``order`` counts rows as they are dealt out.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    distinct = (rows.groupBy("conv", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
                .withColumns({"said": F.md5(F.to_json(F.struct("conv", "role", "text")).cast("binary")), "place": F.struct(F.col("turn").isNotNull(), "turn")}))
    first = distinct.groupBy("said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    visible = F.btrim("text", F.lit(SPACES))
    cut_off = ~F.right(visible, F.lit(1)).isin(".", "!", "?")
    fault = F.when(visible == "", "blank").when(F.col("first") < F.col("place"), "duplicate").when(cut_off, "truncated")
    judged = distinct.join(first, "said", "left").select("conv", "turn", "role", "text", "copies", fault.alias("fault"))
    by = ["conv", "turn", "role", "text"]
    return judged.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("order", F.monotonically_increasing_id())


def chunks_of(ordered: DataFrame) -> DataFrame:
    """``id, conv, roles, orders, codes`` of each conversation's chunks.

    ``roles`` are the initials of all turns. ``orders`` and ``codes`` are of those
    that need not be deleted; a code is the initial, upper-case for a truncated turn.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*STATES), initial).otherwise("-")
    code = F.when(F.col("fault").isNull(), known).when(F.col("fault") == "truncated", F.when(known == "-", "+").otherwise(F.upper(known)))
    rows = F.array_sort(F.collect_list(F.struct("order", initial.alias("initial"), code.alias("code"))))
    grouped = ordered.groupBy("conv", F.shiftright("order", CHUNK_BITS).alias("chunk")).agg(rows.alias("rows"), F.min("order").alias("id"))
    live = F.filter("rows", lambda r: r["code"].isNotNull())
    return grouped.select("id", "conv", F.col("rows.initial").alias("roles"), live["order"].alias("orders"), F.array_join(live["code"], "").alias("codes"))


def options(code: str, state: int, after: list[int]) -> Iterator[tuple[int, str, int]]:
    """Cost, letter and next state of what can be done with a turn, given the costs after it."""
    extra = TRUNCATED_COST if code.isupper() or code == "+" else 0
    role = STATES.find(code.lower())
    yield DELETE_COST + after[state], DELETE, state
    if role == NEXT[state] or role == 1 and state == 0:
        yield extra + after[role], KEEP, role
    yield REROLE_COST + extra + after[NEXT[state]], REROLE, NEXT[state]


def costs_before(code: str, after: list[int]) -> list[int]:
    """For each state, the least cost from a turn on, insertions before it included."""
    costs = [min(options(code, state, after))[0] for state in range(4)]
    user, assistant = min(costs[2], INSERT_COST + costs[3]), min(costs[3], INSERT_COST + costs[2])
    return [min(costs[0], INSERT_COST + user), min(costs[1], INSERT_COST + user), user, assistant]


def passed_back(codes: str, after: list[int]) -> list[int]:
    """The costs before a chunk, less their smallest: equal if they differ by a constant only."""
    for code in reversed(codes):
        after = costs_before(code, after)
    return [cost - min(after) for cost in after]


def trace(codes: str, after: list[int], state: int) -> tuple[list[list[str]], int]:
    """The edits at each turn as letter and role, of the cheapest the first in letter order; and the last state."""
    costs = [after]
    for code in reversed(codes):
        costs.append(costs_before(code, costs[-1]))
    costs.reverse()
    edits = []
    for at, code in enumerate(codes):
        here: list[str] = []
        while not here or here[-1][0] == INSERT:
            ways = [*options(code, state, costs[at + 1]), (INSERT_COST + costs[at][NEXT[state]], INSERT, NEXT[state])]
            letter, state = min((letter, then) for cost, letter, then in ways if cost == costs[at][state])
            here.append(letter + STATES[state])
        edits.append(here)
    return edits, state


def settled(chunks: DataFrame, run: Callable[[Column], Column], edge: Column, guess: Column, order: Column, stages: Stages, name: str) -> DataFrame:
    """``id, conv, given, out`` where ``out = run(given)`` and ``given`` is the ``out`` of the chunk before in ``order``.

    The first chunk is given ``edge``. The others start from ``guess``, and those
    whose neighbour then says otherwise run again, until none is left.
    """
    before = F.lag("out").over(Window.partitionBy("conv").orderBy(order))
    state = chunks.select("id", "conv", F.when(F.lit(False), edge).alias("given"), guess.alias("out"))
    for attempt in count():
        now = state.withColumn("now", F.coalesce(before, edge))
        right = F.col("given").eqNullSafe(F.col("now"))
        wrong = now.where(~right).select("id", "now")
        if attempt and wrong.isEmpty():
            break
        again = chunks.join(wrong, "id").select("id", "conv", F.col("now").alias("given"), run(F.col("now")).alias("out"))
        state = stages.keep(now.where(right).select("id", "conv", "given", "out").unionByName(again), f"{name}_{attempt}")
    return state


def turn_edits(ordered: DataFrame, chunks: DataFrame, stages: Stages) -> DataFrame:
    """``conv, order, step, edit, role, text, times, cost``: all edits, in the order of ``order`` and ``step``."""
    costs = settled(chunks, lambda after: F.udf(passed_back, "array<int>")("codes", after),
                    F.array(*map(F.lit, END)), F.array(*map(F.lit, END)), F.desc("id"), stages, "costs")
    known = stages.keep(chunks.join(costs.select("id", F.col("given").alias("after")), "id"), "chunk_costs")
    states = settled(known, lambda state: F.udf(lambda *x: trace(*x)[1], "int")("codes", "after", state), F.lit(0), F.lit(3), F.asc("id"), stages, "states")
    traced = known.join(states.select("id", "given", "out"), "id")
    edits = F.udf(lambda *x: trace(*x)[0], "array<array<string>>")("codes", "after", "given")
    at_turns = traced.select(F.explode(F.arrays_zip(F.col("orders").alias("order"), edits.alias("edits"))).alias("at")).select("at.*")

    name = F.when(F.substring("edit", 2, 1) == "u", "user").otherwise("assistant")
    letter, deleted = F.substring("edit", 1, 1), F.array(F.lit(DELETE))
    copies = F.when(F.col("copies") > 1, deleted).otherwise(F.slice(deleted, 1, 0))
    each = (ordered.join(at_turns, "order", "left")
            .select("*", F.posexplode(F.concat(F.coalesce("edits", deleted), copies)).alias("step", "edit"), F.size(F.coalesce("edits", deleted)).alias("own")))
    extra = F.when((F.col("fault") == "truncated") & letter.isin(KEEP, REROLE), TRUNCATED_COST).otherwise(0)
    price = F.when(letter == DELETE, DELETE_COST).when(letter == REROLE, REROLE_COST).when(letter == INSERT, INSERT_COST).otherwise(0)
    turns = each.select(
        "conv", "order", "step", letter.alias("edit"), F.when(letter.isin(KEEP, DELETE), F.col("role")).otherwise(name).alias("role"),
        F.when(letter == INSERT, "").otherwise(F.col("text")).alias("text"),
        F.when(F.col("step") < F.col("own"), F.lit(1)).otherwise(F.col("copies") - 1).alias("times"), (price + extra).alias("cost"))

    last = states.groupBy("conv").agg(F.max_by("out", "id").alias("state"))
    answers = F.when(F.col("state") == 1, F.array(F.lit("user"), F.lit("assistant"))).when(F.col("state") == 2, F.array(F.lit("assistant")))
    closing = last.select("conv", F.posexplode(answers).alias("step", "role")).select(
        "conv", F.lit(LAST).alias("order"), "step", F.lit(INSERT).alias("edit"), "role", F.lit("").alias("text"), F.lit(1).alias("times"), F.lit(INSERT_COST).alias("cost"))
    return turns.unionByName(closing)


def repaired_hashes(edits: DataFrame) -> DataFrame:
    """``conv, repaired_sha256`` of the lines ``role:text``, which each task reads in order without holding a conversation."""
    lines = edits.where(F.col("edit") != DELETE).select("conv", "order", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = dict(edits.dtypes)["conv"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, open_conv, running = None, None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv"), ("repaired_sha256", pa.string())])
            done = []
            for conv, line in zip(batch["conv"], batch["line"]):
                if running and conv == open_conv:
                    running.update(b"\n")
                else:
                    if running:
                        done.append({"conv": open_conv.as_py(), "repaired_sha256": running.hexdigest()})
                    open_conv, running = conv, sha256()
                running.update(line.as_py().encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if running:
            yield pa.RecordBatch.from_pylist([{"conv": open_conv.as_py(), "repaired_sha256": running.hexdigest()}], schema)

    dealt = lines.repartition("conv").sortWithinPartitions("conv", "order", "step").select("conv", "line")
    return dealt.mapInArrow(digest, f"conv {kind}, repaired_sha256 string")


def illegal_pairs(chunks: DataFrame) -> DataFrame:
    """``conv, illegal``: neighbouring turns whose roles may not follow each other, copies left out."""
    before = F.lag(F.element_at("roles", -1)).over(Window.partitionBy("conv").orderBy("id"))
    roles = F.concat(F.when(before.isNull(), F.array().cast("array<string>")).otherwise(F.array(before)), "roles")
    joined = chunks.select("conv", roles.alias("roles"))
    pairs = F.zip_with(F.slice("roles", F.lit(1), F.size("roles") - 1), F.slice("roles", F.lit(2), F.size("roles") - 1), lambda a, b: F.concat(a, b))
    return joined.groupBy("conv").agg(F.sum(F.size(F.filter(pairs, lambda pair: ~pair.isin(*SOUND_PAIRS)))).alias("illegal"))


class RepairedConversations:
    """The repair of a table of turns: ``edits`` and ``turns`` have its rows, ``report`` one row per conversation.

    Turns are taken by ``turn_col``, nulls first, then role and text. Blank turns
    and those whose role and text came before must go; keeping a truncated one,
    which ends without ``.``, ``!`` or ``?``, costs extra. Of equally cheap repairs the
    one whose letters (Delete, Insert, Keep, Rerole) sort first is chosen. A null
    role or text is empty, equal rows are copies, a null conversation is one
    of its own, an empty table gives no rows and other columns are ignored.
    """

    def __init__(self, turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 stages: Stages | None = None) -> None:
        stages = stages or Stages(turns.sparkSession)
        self.conv_col = conv_col
        self.ordered = stages.keep(ordered_turns(turns, conv_col, turn_col, role_col, text_col), "ordered_turns")
        self.chunks = stages.keep(chunks_of(self.ordered), "chunks")
        self.edits = stages.keep(turn_edits(self.ordered, self.chunks, stages), "edits")

    def turns(self) -> DataFrame:
        """The repaired conversations: ``conv_col, order, step, role, text``, to be read in that order."""
        return self.edits.where(F.col("edit") != DELETE).select(F.col("conv").alias(self.conv_col), "order", "step", "role", "text")

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """Faults, cost and edits per conversation; also for ids in ``conversations`` that have no turn.

        ``gaps`` counts the numbers missing between the first and the last turn,
        ``illegal`` the neighbours whose roles may not follow each other, ``audit``
        has the letters of all edits.
        """
        def faulty(kind: str) -> Column:
            extra = F.when(F.col("fault") == "blank", "blank").otherwise("duplicate")
            return F.sum((F.coalesce("fault", F.lit("")) == kind).cast("long") + F.when(extra == kind, F.col("copies") - 1).otherwise(0)).alias(kind)

        gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
        faults = self.ordered.groupBy("conv").agg(gaps, *map(faulty, ("blank", "duplicate", "truncated")), F.sum(F.col("copies") - 1).alias("again"))
        part = F.array_sort(F.collect_list(F.struct("order", "step", F.expr("repeat(edit, CAST(times AS INT))").alias("letters"))))
        parts = self.edits.groupBy("conv", F.shiftright("order", CHUNK_BITS).alias("chunk")).agg(
            F.array_join(part["letters"], "").alias("letters"), F.sum(F.col("cost") * F.col("times")).alias("cost"))
        audits = parts.groupBy("conv").agg(F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "letters")))["letters"], "").alias("audit"),
                                           F.sum("cost").alias("cost"))
        tables = [faults, illegal_pairs(self.chunks), audits, repaired_hashes(self.edits)]
        ids = tables[0].select("conv") if conversations is None else conversations.select(F.col(self.conv_col).alias("conv")).distinct()
        for table in tables:
            other = table.withColumnRenamed("conv", "other")
            ids = ids.join(other, F.col("conv").eqNullSafe(F.col("other")), "left").drop("other")
        numbers = {"illegal": F.col("illegal") + F.col("again")}
        counts = [F.coalesce(numbers.get(n, F.col(n)), F.lit(0)).cast("long").alias(n) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        return ids.select(F.col("conv").alias(self.conv_col), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                          F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"))
