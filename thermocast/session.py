"""Where jobs keep their own files: the session's shared checkpoint folder.

On a cluster, ``spark.checkpoint.dir`` names a folder that every executor and
the driver can reach (HDFS, S3, a shared mount).  Jobs that must write
intermediate tables, model bundles or streaming checkpoints of their own take
a fresh sub-folder of it, so no run ever reuses or deletes another's files.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A local
    session without one gets a new temporary folder, which is also set as its
    checkpoint folder; a cluster session without one is an error, because a
    machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="thermocast-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[app])
    return _LOCAL_FALLBACK[app]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/thermocast/{name}-{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def content_fingerprint(spark: SparkSession, path: str) -> str:
    """Size and latest modification time of everything under ``path``, as text.

    Identifies one version of an input table cheaply (a metadata call, no scan).
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    latest = 0
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        latest = max(latest, int(files.next().getModificationTime()))
    return f"{int(summary.getLength())}:{int(summary.getFileCount())}:{latest}"


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())
