"""Session helpers: a configured SparkSession and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

MOSCOW_OFFSET = "+03:00"


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Timestamps are interpreted in UTC so that ``captured_at`` instants convert
    to Moscow wall time the same way on every cluster.  AQE coalesces the
    small shuffles of narrow days and splits skewed join partitions of the
    largest seller account.  Stored tables get standard UTC-adjusted
    microsecond timestamps rather than the legacy INT96 encoding.  A small
    file-open cost lets small landed files of pages split by row group, so
    CPU-heavy page decoding spreads over all cores; large files split at
    ``spark.sql.files.maxPartitionBytes`` as usual.  Arrow batches to the
    page and workbook decoders are capped at 256 records: each record carries a
    whole page or file, and the default of 10,000 would put gigabytes in one
    Python worker.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
               .config("spark.sql.files.openCostInBytes", str(512 * 1024))
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
               .config("spark.sql.variant.allowDuplicateKeys", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local folder would not survive the loss
    of an executor, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="marketlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def write_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Store ``df`` as a scratch table in the shared folder and return it read back.

    This cuts the lineage: the rows are computed once, survive the loss of an
    executor, and are deleted when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    fs, hpath = hadoop_path(spark, path)
    fs.deleteOnExit(hpath)
    return spark.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The Hadoop filesystem that holds ``path``, and the path as that filesystem names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the filesystem that Spark would use for it."""
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)
