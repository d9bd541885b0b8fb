"""Session helpers: shared scratch and checkpoint folders, table loading."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spanfold.work.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none (a local run or a test), a fresh folder is made
    and registered so that ``DataFrame.checkpoint`` and stream checkpoints work.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="spanfold-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one job's tables and stream state.

    It lies under ``spanfold.work.dir`` when set, else under the shared
    checkpoint folder, so that every executor sees it.
    """
    base = spark.conf.get(WORK_DIR_CONF, None) or checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def unique_name(prefix: str) -> str:
    """A catalog-safe table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


#: Applications whose workers have the package.
_SHIPPED_TO: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Stages that run Python on executors (the OTLP decoder, spec checks) unpickle
    functions from this package. When the package is not already installed on
    the workers, a zip of it is sent with ``addPyFile``. Each run of a stream has a
    session of its own, so what has been sent is remembered for the application.
    """
    with _SHIPPING:
        application = spark.sparkContext.applicationId
        if application not in _SHIPPED_TO:
            _send_package(spark)
            _SHIPPED_TO.add(application)


def _send_package(spark: SparkSession) -> None:
    import importlib.util
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="spanfold-pyfiles-"), "spanfold.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg_dir):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, root))
    assert importlib.util.find_spec("spanfold") is not None
    spark.sparkContext.addPyFile(out)
