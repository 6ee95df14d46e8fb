"""Session defaults and the shared work folder.

Every job cuts hours and days in UTC from epoch microseconds, so results do
not depend on the session time zone; the builder still pins UTC so that
displayed timestamps read the same everywhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
TARGET_PARTITION_BYTES = 256 << 20


def scale_settings(shuffle_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Shuffle settings for a job expected to shuffle about ``shuffle_bytes``.

    Adaptive execution can merge small shuffle partitions but not split
    large ones (outside skewed joins), so the initial partition count must
    be sized for the largest shuffle: about ``target_bytes`` per reducer.
    The jobs shuffle projected rows (roughly a fifth of the stored bytes
    for telemetry), so pass that volume, not the table size.
    """
    n = max(8, -(-int(shuffle_bytes) // int(target_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_bytes),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
    }


def build_session(master: str | None = None, app_name: str = "linewatch",
                  shuffle_partitions: int | None = None,
                  expected_shuffle_bytes: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions (one machine may carry a large
    share of all telemetry). On a cluster pass ``expected_shuffle_bytes`` so
    the shuffle partition count fits the data (see ``scale_settings``).
    ``driver_memory`` applies when this call starts the JVM; in local mode
    it is the memory of every task.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if expected_shuffle_bytes:
        for key, value in scale_settings(expected_shuffle_bytes).items():
            builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh private folder,
    which is then registered as its checkpoint folder; a cluster session
    without one is an error, because a machine-local folder would be lost
    with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="linewatch-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there.

    For a DataFrame that two branches of one plan read, so its inputs are
    scanned, deduped and shuffled once. The copy survives lost executors and
    has no lineage behind it. Select the needed columns first: all are
    written. Spark removes the files once nothing refers to the DataFrame
    any more (``spark.cleaner.referenceTracking.cleanCheckpoints``, which
    ``build_session`` sets).
    """
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per context.

    Jobs whose per-group state step runs in Python workers call this; it
    zips the package and adds it with ``addPyFile`` (as ``--py-files``
    would), so executors need no installed copy. Harmless where the package
    is installed on the cluster already.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    import linewatch
    pkg_dir = os.path.dirname(os.path.abspath(linewatch.__file__))
    fd, zpath = tempfile.mkstemp(prefix="linewatch-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zpath, "w") as z:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
