"""Session settings, table folders and run directories."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Upper bound on dictionary keys for a broadcast lookup; beyond it the lookup
#: falls back to a shuffled equi-join. Override with this session setting.
MAX_BROADCAST_KEYS_CONF = "routewise.lookup.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 5_000_000

#: Upper bound on rows of a small per-partition table (restart points,
#: per-key counts) for a broadcast join.
MAX_BROADCAST_ROWS_CONF = "routewise.join.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def build_session(app_name: str = "routewise", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Large streaming state (deduplication keys) is kept off-heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, the layout of an exported table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and run directories.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without one
    gets a fresh private folder, since its executors share the driver's disk;
    a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="routewise-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh run directory; outputs and checkpoints of one run live under it."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """A ``file:`` URI or plain path as a local file-system path."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small derived tables that are both counted (to size a join) and
    reused, so they are computed once and survive the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    For large tables that several steps read: each takes only the columns it needs, and a
    lost executor costs a re-read, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, as ``--py-files`` would.

    Python tasks (the CSV decoder, REST posts) import ``routewise``. In a
    local-mode session a zip of the installed package is added once; on a
    cluster the package is deployed with the application (``--py-files``),
    so nothing is staged on the driver.
    """
    import shutil

    if not spark.sparkContext.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    key = f"{id(spark.sparkContext)}:{pkg_dir}"
    if key in _SHIPPED:
        return
    staging = tempfile.mkdtemp(prefix="routewise-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "routewise"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="routewise"
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
