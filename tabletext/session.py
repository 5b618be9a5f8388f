"""Session set-up and the shared working folder.

`build_session` opens a session with the settings the jobs are tuned for.
`workspace` returns the shared folder that jobs write their outputs, saved
models and lineage cuts into: the cluster's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "tabletext",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Open (or reuse) a session with adaptive execution and UTC session time.

    `shuffle_partitions` should be sized so one shuffle partition stays around
    100-200 MB at the target scale; adaptive execution then coalesces small
    partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Stream state in RocksDB: memory stays bounded for large key spaces.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        # Checkpoints made by this session are removed once nothing uses them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory.

    On a cluster this must be a shared file system named by
    `spark.checkpoint.dir`. Only a local-mode session without the setting gets
    a fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder")
            folder = tempfile.mkdtemp(prefix="tabletext-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder


def new_output_path(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, under the workspace, for one job run."""
    return f"{workspace(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def new_table_name(label: str) -> str:
    """A catalog table name unique to one job run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder, so a lost executor
    does not replay the plan that produced it."""
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)
