"""Writers for the job's outputs. Every writer replaces what a path held before."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# With this on, Spark deletes a query's shuffle files when it ends, not when its plan is garbage collected.
DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_single_csv(df: DataFrame, path: str) -> None:
    """One headed CSV part, replacing earlier output; for small, bounded results.

    Text keeps the white space at its edges and times are written in UTC.
    An empty result still gets a file with its header.
    """
    (
        df.coalesce(1).write.mode("overwrite").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("timeZone", "UTC")
        .csv(path)
    )


def write_json_document(df: DataFrame, path: str) -> None:
    """Rows as JSON objects in one part file, replacing earlier output."""
    df.coalesce(1).write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("timeZone", "UTC").json(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), replace_partitions: bool = False) -> None:
    """A Parquet table. With ``replace_partitions`` only the partitions present in ``df`` are replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that must cut lineage or keep streaming progress store it there.
    The session's checkpoint directory is set from it when unset. A
    local-mode session (driver and executors on one machine) without the
    setting gets a fresh folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # The checkpoint dir gets a per-application subfolder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        import tempfile

        folder = tempfile.mkdtemp(prefix="tidewatch-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and job state")


def run_folder(spark: SparkSession) -> str:
    """A new path in the cluster's shared folder; what is written there goes when the session's JVM ends."""
    folder = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    Later steps start from the stored rows: they are computed once, survive
    lost executors, and joins on them can split hot keys because nothing is
    left of the plan that made them. Zstandard keeps them small: they hold
    the disk until the session ends. What was shuffled to make them is
    deleted at once.
    """
    spark = df.sparkSession
    folder = run_folder(spark)
    before = spark.conf.get(DROP_SHUFFLED)
    spark.conf.set(DROP_SHUFFLED, True)
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(DROP_SHUFFLED, before)
    return spark.read.schema(df.schema).parquet(folder)
