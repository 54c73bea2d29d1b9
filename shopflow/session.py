"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every shopflow job relies on: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions; UTC keeps any
# session-zone dependent rendering stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keyed streaming state (visit history, previous readings) grows with the
    # number of keys; RocksDB keeps it off the JVM heap and checkpoints it
    # incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def create_session(master: str | None = None, app_name: str = "shopflow",
                   shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the shopflow defaults.

    On a cluster leave ``master`` as None so spark-submit decides, and size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB.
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
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "that every executor can reach")
    # Local mode only: nothing else can see the folder anyway.
    root = tempfile.mkdtemp(prefix="shopflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint directory for one job run.

    Each call returns a new, unused path, so repeated runs never read or
    overwrite one another's output.
    """
    return f"{_checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint root, setting a local one only when none is configured."""
    root = _checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make ``shopflow`` importable in local-mode Python workers (needed by pandas-backed state).

    On a cluster, deploy the package with ``--py-files`` or install it on the
    executors; nothing is shipped from here.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if not (sc.master or "").startswith("local") or sc.applicationId in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    out = Path(tempfile.mkdtemp(prefix="shopflow-code-")) / "shopflow.zip"
    with zipfile.ZipFile(out, "w") as zf:
        for f in sorted(pkg.rglob("*.py")):
            zf.write(f, f.relative_to(pkg.parent))
    sc.addPyFile(str(out))
    _SHIPPED.add(sc.applicationId)
