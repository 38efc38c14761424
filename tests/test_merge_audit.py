"""Merging local clusterings and the audits, on made-up dumps."""

from __future__ import annotations

from mistgrid.operators import audit

# Made-up dumps for the tests: (run, slab, local_id, point).
MERGE = [(1, 0, 1, 1), (1, 0, 1, 4), (1, 0, 2, 2), (1, 0, 3, 3), (1, 0, 5, 5),
         (1, 1, 1, 1), (1, 1, 2, 2), (1, 1, 2, 4), (1, 1, 3, 3)]
AUDIT = [(1, 0, 1, 1), (1, 0, 1, 2), (1, 0, 1, 2), (1, 0, 1, 3), (1, 0, 2, 2), (1, 0, 2, 4),
         (1, 0, 3, 3), (1, 0, 3, 5)]
SCHEMA = "run_id long, slab_id int, local_id long, point_id long"


def groups(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.cluster_id, set()).add(r.point_id)
    return out


def test_audits(spark):
    dump = spark.createDataFrame(AUDIT, SCHEMA)
    pairs = {(r.cluster_id, r.other_id) for r in audit.overlapping_clusters(dump).collect()}
    assert pairs == {(1, 2), (2, 1), (1, 3), (3, 1)}
    inter = {(r.cluster_id, r.other_id, r.point_id): r.copies for r in audit.cluster_intersection(dump).collect()}
    assert inter[(1, 2, 2)] == 2 and inter[(1, 3, 3)] == 1
    dups = [(r.local_id, r.point_id, r.n) for r in audit.duplicate_members(dump).collect()]
    assert dups == [(1, 2, 2)]
    summary = audit.local_cluster_summary(dump).collect()[0]
    assert (summary.n_clusters, summary.n_rows, summary.n_points) == (3, 8, 5)
