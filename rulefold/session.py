"""Session helpers: a tuned local session and shared scratch locations."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: exact text keys, UTC time and adaptive planning.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # partition values such as item numbers are text; never let '041' become 41
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rulefold",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster pass ``master=None`` and let the launcher decide; locally pass
    e.g. ``"local[8]"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and job outputs that must survive the loss of an executor go
    below it. A local session without the setting gets a fresh folder of its
    own; a cluster session without it is an error, because a machine-local
    folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not re.match(r"local(\[|$)", master):  # local-cluster has executors of its own
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="rulefold-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_run_folders: set[str] = set()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the shared root for one run of ``job``."""
    path = f"{shared_root(spark)}/rulefold/{job}/{uuid.uuid4().hex}"
    _run_folders.add(path)
    return path


def stored(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``df`` written to a run folder and read back, and that folder: cuts the lineage like a checkpoint, but
    takes less room and can be dropped early."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that never broadcasts it.

    A broadcast table takes at least a memory page of up to 64 MB on the driver until garbage is
    collected there, however few its rows, so jobs with many small joins would fill the driver.
    """
    return df.hint("merge")


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Every action inside deletes its shuffle files when it ends.

    Otherwise they stay until the driver collects garbage, so a job of many checkpointed rounds holds the
    files of all rounds at once. Only for actions whose result is saved: a second run would shuffle again.
    """
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


def drop_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``run_folder`` named in this process, once nothing reads it any more."""
    if path not in _run_folders:
        raise ValueError(f"{path} is no run folder of this process")
    _run_folders.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
