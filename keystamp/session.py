"""Session helpers: a local session for command-line runs and tests, and the
shared work folder that jobs use for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "keystamp") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster ``spark.checkpoint.dir`` must name it when the session starts
    (or ``SparkContext.setCheckpointDir`` afterwards): a folder that the driver
    and every executor can reach.  Only a local session without one gets a
    fresh private folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("start the session with spark.checkpoint.dir set to a shared folder to run jobs on a cluster")
        root = tempfile.mkdtemp(prefix="keystamp-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder name of its own under the checkpoint root for one run of a job.
    Spark creates the folder with the first table written there."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Let Python workers run this package's code without installing it.

    Functions that run library code inside Python workers (the per-key walk,
    sketches, stateful processors) call this.  It registers the package with
    cloudpickle to be pickled by value, so functions and classes travel with
    the tasks, including to the streaming runner that Spark starts on the
    driver.  Deployments that install the package on workers lose nothing.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    cloudpickle.register_pickle_by_value(package)
