"""Session settings, the shared work folder and lineage cuts.

Iterative operators (connected components, the survival fixpoint, k-means)
cut their lineage every round by writing the round as a Parquet table in
the folder the cluster names in ``spark.checkpoint.dir``. A caller that wants a job to resume after a stop
passes its own ``work_dir``: each finished stage is kept there as Parquet,
and a rerun reads it back instead of recomputing it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "mistgrid", extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume (AQE on, UTC)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. In local mode, where the machine is the
    whole cluster, an unset folder is replaced by a fresh one under the
    temporary folder; on a real cluster an unset folder is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mistgrid-ckpt-"))
    return sc.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, not a file, on the cluster's file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def publish(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet so that ``path`` appears complete or not at all.

    The table is written beside its place and renamed when it is finished. A
    folder that exists is left as it is.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return
    parent, _, name = path.rstrip("/").rpartition("/")
    unfinished = f"{parent}/_unfinished-{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(unfinished)
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(unfinished), jvm.org.apache.hadoop.fs.Path(path)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(source, target) and not fs.exists(target):
        raise OSError(f"could not move {unfinished} to {path}")


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that begin with ``prefix``, sorted."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().startswith(prefix))


def write_note(spark: SparkSession, path: str, line: str) -> None:
    """Writes one line of text as the file ``path``, on any file system of the cluster."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    out.writeBytes(line)
    out.close()


def plan_origin(df: DataFrame) -> str:
    """A hash of a table's logical plan with its settings, and of the names and total size of the files it reads.

    The numbers that Spark gives to columns and lambda variables are left out, as they change from run to run.
    """
    plan = df._jdf.queryExecution().analyzed()
    steps = re.sub(r"#\d+L?|(?<=[a-z])_\d+\b|\[id=[^\]]*\]|@[0-9a-f]+", "", plan.toString())
    size = str(plan.stats().sizeInBytes())
    return sha256("\n".join([steps, size, *sorted(df.inputFiles())]).encode()).hexdigest()


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that finish inside the block delete their shuffle files at once.

    Spark otherwise keeps them until the driver happens to collect garbage,
    so a job of many written stages would hold the shuffles of all of them.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Stages:
    """Materialises intermediate results as Parquet to cut lineage.

    Each stage is written once under a work folder and read back, which
    costs one job (a reliable ``checkpoint()`` costs two: one to compute,
    one to write) and gives later scans column pruning. Without a
    ``work_dir`` a fresh folder under the checkpoint root is used. With one,
    a stage whose ``_SUCCESS`` marker exists is reused, so a stopped job
    rerun with the same folder resumes where it left off.

    What a reusable stage was made from is noted in ``_made_from``. A
    rerun with other settings or inputs raises instead of returning the old result.
    """

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        self.spark = spark
        self.resumable = work_dir is not None
        self.work_dir = (work_dir or fresh_work_dir(spark, "stages")).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def done(self, name: str) -> bool:
        return self.resumable and path_exists(self.spark, f"{self.work_dir}/{name}/_SUCCESS")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        if self.resumable:
            self._check_origin(df, name)
        if not self.done(name):
            with shuffle_files_freed(self.spark):
                df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def discard(self, *names: str) -> None:
        """Deletes stages that this run wrote and no longer needs, to free their disk space.

        Stages of a folder that a caller named are kept, since a rerun resumes from them.
        """
        if self.resumable:
            return
        for name in names:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def _check_origin(self, df: DataFrame, name: str) -> None:
        note, origin = f"{self.work_dir}/_made_from/{name}", plan_origin(df)
        if not path_exists(self.spark, note):
            if self.done(name):
                raise ValueError(f"{self.path(name)} does not say what it was made from; use a new work folder")
            write_note(self.spark, note, origin)
        elif self.spark.read.text(note).first()[0] != origin:
            raise ValueError(f"{self.path(name)} was made with other settings or inputs; use a new work folder")

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
