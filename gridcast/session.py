"""Spark session helpers and the shared work folder for stored stages.

Jobs that store a stage (the season store, the processed tables, the feature
table, the model bundle, stream checkpoints) write below one shared folder.
On a cluster that folder is the one named by ``spark.checkpoint.dir``, which
every executor can reach. Only when the session names none (a laptop or a
test run) is a fresh local folder made and registered as the checkpoint dir.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "gridcast",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "12g") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no web UI.
    In local mode the driver is the only JVM, so its heap is the memory."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (live leaderboards, lap sets) lives in RocksDB, off the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for stored stages and checkpoints.

    Read from the session (``spark.checkpoint.dir`` or a checkpoint dir set
    earlier). A local session that names none gets a fresh local folder; on a
    cluster that is an error, as executors would not see each other's files.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a random subfolder; its parent is the root given.
        return os.path.dirname(current.rstrip("/"))
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="gridcast-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/gridcast-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared root and read
    it back: later jobs start from the stored table instead of recomputing
    its lineage, and a lost executor recomputes from the files."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths`` (name, size, modification
    time): it changes whenever any input file is added, removed or rewritten."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    items = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            items.append(f"{path}:absent")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            items.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(items)).encode()).hexdigest()[:16]


def stored_stage(df_builder, spark: SparkSession, name: str, signature: str,
                 rebuild: bool = False) -> DataFrame:
    """The table ``name`` for inputs with ``signature``, stored below the
    shared root: read back if a complete copy exists, else built by
    ``df_builder()``. A build is written to its own folder and renamed into
    place only where no copy exists yet, so readers of a stored copy are
    never disturbed and a failed build leaves nothing half-written behind
    the shared name. With ``rebuild`` the table is always built anew (and
    that build is returned). A different signature never sees another's
    copy, so changed inputs always rebuild."""
    path = f"{shared_root(spark)}/gridcast-{name}-{signature}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if not rebuild and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")):
        return spark.read.parquet(path)
    staging = f"{path}.build-{uuid.uuid4().hex[:12]}"
    df_builder().write.mode("overwrite").parquet(staging)
    if not fs.exists(target) and fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        return spark.read.parquet(path)
    return spark.read.parquet(staging)
