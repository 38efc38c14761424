"""What to ask the feeds for again: the cells that incomplete points lack.

A complete point has a 3 x 3 block of unit cells on the first two axes. If the cells
that arrived span the block, the missing ones are known; otherwise the whole point is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mistgrid.functions.cells import CELL_TYPE
from mistgrid.plans.common import CURRENT_CELLS_CTE, cells
from mistgrid.session import Stages
from mistgrid.tables import load

POINT = ["space_id", "point_id"]
BLOCK_CELLS = 9


def point_blocks(current: DataFrame) -> DataFrame:
    """Per point: its number of cells, the block's lowest corner ``x, y`` and its further axes ``rest``; ``known`` if they are certain."""
    x, y = F.get("cell", F.lit(0)), F.get("cell", F.lit(1))
    rest = F.slice("cell", 3, F.greatest(F.size("cell") - 2, F.lit(0)))
    spans = current.groupBy(*POINT).agg(
        F.count("*").alias("n"), F.min(x.lo).alias("x"), F.max(x.lo).alias("x_top"), F.min(y.lo).alias("y"), F.max(y.lo).alias("y_top"),
        F.bool_and((x.hi == x.lo + 1) & (y.hi == y.lo + 1)).alias("units"), F.min(rest).alias("rest"), F.max(rest).alias("other_rest"))
    known = F.col("units") & (F.col("x_top") - F.col("x") == 2) & (F.col("y_top") - F.col("y") == 2) & (F.col("rest") == F.col("other_rest"))
    return spans.select(*POINT, "n", "x", "y", "rest", F.coalesce(known, F.lit(False)).alias("known"))


def missing_cells(cell_rows: DataFrame, current: DataFrame) -> DataFrame:
    """``space_id, point_id, cell, reason`` for every cell that a point of ``cell_rows`` lacks.

    The reason is ``rejected`` if the cell was delivered but is not current,
    ``missing`` if it never came, and ``unknown``, with a null cell, if the block is uncertain.
    """
    blocks = cell_rows.select(*POINT).distinct().join(point_blocks(current), POINT, "left").where(F.coalesce("n", F.lit(0)) < BLOCK_CELLS)
    unit = "named_struct('lo', {0} + {1}, 'hi', {0} + {1} + 1)"
    cell = F.expr(f"concat(array({unit.format('x', 'dx')}, {unit.format('y', 'dy')}), rest)").cast(CELL_TYPE)
    steps = F.explode(F.array(*[F.struct(F.lit(k // 3).alias("dx"), F.lit(k % 3).alias("dy")) for k in range(BLOCK_CELLS)]))
    wanted = blocks.where("known").select("*", steps.alias("step")).select("*", "step.*").select(*POINT, cell.alias("cell"))
    delivered = cell_rows.select(*POINT, "cell").distinct().withColumn("came", F.lit(True))
    lacking = (wanted.join(current.select(*POINT, "cell"), [*POINT, "cell"], "left_anti").join(delivered, [*POINT, "cell"], "left")
               .select(*POINT, "cell", F.when(F.col("came"), "rejected").otherwise("missing").alias("reason")))
    whole = blocks.where(~F.coalesce("known", F.lit(False)))
    return lacking.unionByName(whole.select(*POINT, F.lit(None).cast(CELL_TYPE).alias("cell"), F.lit("unknown").alias("reason")))


def redelivery_requests(spark: SparkSession, base: str) -> DataFrame:
    """The cells to ask the feeds for again."""
    return missing_cells(load(spark, base, "cell_rows"), Stages(spark).keep(cells(spark, base), "cells"))


# Reference SQL (DuckDB), used by the tests.
REDELIVERY_REQUESTS_SQL = CURRENT_CELLS_CTE + """,
spans AS (
  SELECT space_id, point_id, count(*) AS n, min(cell[1].lo) AS x, min(cell[2].lo) AS y, any_value(cell[3:]) AS rest,
         coalesce(bool_and(cell[1].hi = cell[1].lo + 1 AND cell[2].hi = cell[2].lo + 1) AND max(cell[1].lo) - min(cell[1].lo) = 2
                  AND max(cell[2].lo) - min(cell[2].lo) = 2 AND count(DISTINCT cell[3:]) = 1, false) AS known
  FROM cur GROUP BY space_id, point_id
),
blocks AS (
  SELECT p.space_id, p.point_id, s.x, s.y, s.rest, coalesce(s.known, false) AS known
  FROM (SELECT DISTINCT space_id, point_id FROM cell_rows) p LEFT JOIN spans s USING (space_id, point_id) WHERE coalesce(s.n, 0) < 9
),
wanted AS (
  SELECT space_id, point_id, list_concat([{'lo': (x + i)::INT, 'hi': (x + i + 1)::INT}, {'lo': (y + j)::INT, 'hi': (y + j + 1)::INT}], rest) AS cell
  FROM blocks, range(3) a(i), range(3) b(j) WHERE known
)
SELECT w.space_id, w.point_id, w.cell,
       CASE WHEN EXISTS (SELECT 1 FROM cell_rows r WHERE r.space_id = w.space_id AND r.point_id = w.point_id AND r.cell = w.cell)
            THEN 'rejected' ELSE 'missing' END AS reason
FROM wanted w WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.space_id = w.space_id AND c.point_id = w.point_id AND c.cell = w.cell)
UNION ALL SELECT space_id, point_id, NULL, 'unknown' FROM blocks WHERE NOT known
"""
