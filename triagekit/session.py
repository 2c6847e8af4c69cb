"""Spark session set-up and the shared work folder.

Jobs that must persist intermediate results (teacher scores, splits, models,
stream progress) write them below one shared folder.  On a cluster that folder
is the one named by ``spark.checkpoint.dir``; it must be visible to every
executor.  Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[str, str] = {}


def build_session(
    app_name: str = "triagekit",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the operators rely on.

    UTC session time zone (hourly windows and timestamps are UTC), adaptive
    execution with partition coalescing and skew-join splitting, Arrow for
    pandas transfers, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder for persisted intermediate results.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``).  When it is
    unset and the session is local, a private folder is created and registered
    as the checkpoint folder; a cluster session without the setting is an
    error, since a machine-local folder would not be shared by executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    key = sc.applicationId
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="triagekit-")
        sc.setCheckpointDir(_LOCAL_WORK[key])
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below :func:`shared_dir`."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/triagekit/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python on executors (``mapInPandas``, pandas UDFs,
    Python ML stages) call this; the package is zipped and added with
    ``addPyFile``, so workers never depend on the driver's working folder.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="triagekit-pkg-")
    zip_path = os.path.join(zip_dir, "triagekit.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(sc.applicationId)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def path_size(spark: SparkSession, path: str) -> int:
    """Total bytes below ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(jpath).getLength())


def path_version(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of the files of a table; it changes whenever the table is written again."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(jpath))
