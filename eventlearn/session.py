"""Spark session helpers: building a session and locating shared work folders.

Jobs in this library cut long lineages with ``DataFrame.checkpoint()`` and write
intermediate tables (feature files, probability files, stream state) below the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
shared storage on a real cluster; the library only chooses its own folder when
the setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "eventlearn",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with settings this library is tuned for.

    AQE stays on so joins switch to broadcast only when the runtime size of a
    side is below ``spark.sql.autoBroadcastJoinThreshold``, and skewed join
    partitions are split at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure Spark uses it.

    The cluster's ``spark.checkpoint.dir`` wins.  Only a local-mode session
    without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="eventlearn-ckpt-")
    sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint folder for this library's tables."""
    return "/".join([checkpoint_dir(spark), "eventlearn", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder for one run's outputs."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def stable_key(*values) -> str:
    """A short digest naming outputs that depend on the given inputs and settings."""
    text = "|".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists; a path without a scheme is one of the default file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def input_files(spark: SparkSession, *paths: str) -> dict[str, str]:
    """The files under ``paths``, by a name that changes with their size or modification time; from metadata only."""
    sc = spark.sparkContext
    found = {}
    for path in paths:
        hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
        while files is not None and files.hasNext():
            status = files.next()
            place = status.getPath().toString()
            if not status.getPath().getName().startswith(("_", ".")):
                found[f"{place}|{status.getLen()}|{status.getModificationTime()}"] = place
    return found


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A digest of the files under ``paths``.

    Stored tables keyed by it are reused only while their inputs are unchanged.
    """
    return stable_key(*paths, *sorted(input_files(spark, *paths)))
