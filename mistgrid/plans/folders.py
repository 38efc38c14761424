"""Clusters whole dataset folders with the caller's settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mistgrid.operators import density
from mistgrid.plans.common import EPS, METRIC, MIN_PTS
from mistgrid.plans.linear import model_for, summary_of
from mistgrid.session import Stages, fresh_work_dir
from mistgrid.sources import folders, writers


def cluster_dataset_folders(spark: SparkSession, root: str, out: str | None = None, eps=EPS, min_pts: int = MIN_PTS, metric: str = METRIC) -> DataFrame:
    """The linear clustering of every dataset folder under ``root``: ``space_id, cluster_id, point_id``.

    Writes under ``out`` (default: a new work folder) the folders refused for
    want of a readable sidecar (``refused``), the lines set aside with their
    reason (``rejected_lines``), a count of clusters and points per space
    (``report``) and each cluster's lines (``clusters/space_id=<id>/cluster_id=<id>``).
    Noise has no row. With the same ``out`` a stopped run resumes.
    """
    stages = Stages(spark, out or fresh_work_dir(spark, "dataset-folders"))
    info = stages.keep(folders.folder_info(spark, root), "info")
    stages.keep(info.where("reason IS NOT NULL").select("space_id", "reason"), "refused")
    lines = stages.keep(folders.folder_lines(spark, root, info), "lines")
    stages.keep(lines.where("reason IS NOT NULL").select("space_id", "file_name", "line", "reason"), "rejected_lines")
    cells = lines.where("reason IS NULL").select("space_id", "point_id", "cell", "prob")
    model = model_for(cells, eps, min_pts, metric, stages)
    members = stages.keep(density.disband_members(model), "members")
    stages.keep(summary_of(members, model.points, ["space_id"]), "report")
    if not stages.done("clusters"):
        writers.write_clusters(writers.cluster_lines(cells, members), stages.path("clusters"), mode="overwrite")
    return members.select("space_id", "cluster_id", "point_id")
