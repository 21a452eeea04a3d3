"""Session helpers: a tuned local session for tests and tools, and shared work folders.

Jobs that write intermediate or final files put them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
cluster.  Only when that setting is absent and Spark runs in local mode is a
fresh private folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Long documents: keep Arrow batches small so a batch fits a worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Stream dedup keeps every text hash it has seen; RocksDB keeps that state off the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "corpusmill") -> SparkSession:
    """A local session with the settings the jobs are written for."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    b = b.config("spark.driver.memory", "16g")
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOT: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, local mode gets a fresh private folder; a
    cluster must configure shared storage, so an error is raised there.
    """
    global _LOCAL_ROOT
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running corpusmill jobs")
        # A core setting cannot change at run time, so local mode keeps its fallback here.
        if _LOCAL_ROOT is None:
            _LOCAL_ROOT = tempfile.mkdtemp(prefix="corpusmill-")
        root = _LOCAL_ROOT
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder under the shared checkpoint folder for one run of a job; writers create it."""
    root = checkpoint_root(spark)
    return os.path.join(root, "corpusmill", name, uuid.uuid4().hex[:12])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back, so later steps that
    read it several times (quantiles, counts, numbering) do not recompute it, and a
    lost executor recomputes from the written table instead of the whole lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``corpusmill`` importable in Python workers, once per application.

    Pandas UDFs and ``mapInPandas`` functions defined in this package are
    pickled by reference, so executors must be able to import it.  In local
    mode a zip of the package is added with ``addPyFile`` (the programmatic
    form of ``--py-files``); a cluster gets it from ``--py-files``.
    """
    import shutil

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        # On a cluster the package is deployed with --py-files (or installed on the
        # executors); nothing is built in a machine-local folder there.
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="corpusmill-pyfiles-"), "corpusmill")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
