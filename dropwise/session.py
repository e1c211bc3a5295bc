"""Spark session and working-folder helpers."""
from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

import dropwise

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "dropwise", extra: dict | None = None) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder for stores, staging and stream progress: the session's checkpoint folder.

    Only a local-mode session without one gets a fresh temporary folder (set as its
    checkpoint folder so later calls share it); a cluster must name a shared folder in
    ``spark.checkpoint.dir``."""
    d = checkpoint_dir(spark)
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="dropwise-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def store_root_for(spark: SparkSession, folder: str, name: str = "store", profile_name: str = "operations_orders") -> str:
    """A store folder under the working root, one per input folder, code version and
    profile (a changed rule set never reads a store written under the old one)."""
    profile = (Path(dropwise.__file__).parent / "profiles" / f"{profile_name}.json").read_bytes()
    key = folder.rstrip("/").encode() + dropwise.__version__.encode() + profile
    digest = hashlib.sha1(key).hexdigest()[:12]
    return f"{work_root(spark)}/dropwise/{name}-{digest}"


def materialize(df):
    """Write df to the session's checkpoint folder and continue from the written copy.

    Used where a frame feeds several branches of a plan: it is computed once, later plans
    start from a small leaf instead of repeating its lineage, and a lost executor recomputes
    from the checkpoint rather than from the sources."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df, path: str | None = None):
    """Write df as Parquet and continue from the files, by default in a new working folder.

    As with :func:`materialize`, what follows starts from the written copy. Here later plans read
    only the columns that they need, and the planner knows the size of what it may broadcast."""
    path = path or f"{work_root(df.sparkSession)}/dropwise/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


HEAVY_PROJECTIONS = {
    # the JVM only interprets methods with more bytes of code: Spark generates many short ones instead
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # rows take long for their size, so tasks get fewer of them and end at about the same time
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # a join by batch before an aggregate by line must not leave all lines of a large batch to one task
    "spark.sql.requireAllClusterKeysForDistribution": "true",
}


@contextmanager
def heavy_projections(spark: SparkSession) -> Iterator[None]:
    """Settings for plans that spend their time on wide projections. Results don't depend on them."""
    before = {name: spark.conf.get(name) for name in HEAVY_PROJECTIONS}
    try:
        for name, value in HEAVY_PROJECTIONS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
