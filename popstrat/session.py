"""Session helpers: shared scratch space, lineage cuts and checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (panels, model variant keys, sample lists, block offsets)
# are narrow; they are broadcast only when a count proves them below this many
# rows, otherwise the join shuffles and adaptive execution decides at run time.
BROADCAST_MAX_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and default outputs below it, so they
    survive the loss of an executor.  The setting must name a folder every
    executor can reach (HDFS, object store, shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach"
        )
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/popstrat/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Materialize ``df`` to the reliable checkpoint folder and drop its lineage.

    A reliable checkpoint survives executor loss, unlike caching alone.
    With ``keep_partitioning`` the checkpoint is planned without adaptive
    execution, so the result remembers its hash partitioning and later joins
    and aggregations on the same keys (with the session's shuffle partition
    count) run without re-shuffling it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Cache first: writing a checkpoint otherwise computes the plan twice.
    df.persist()
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        if keep_partitioning:
            spark.conf.set("spark.sql.adaptive.enabled", "false")
        return df.checkpoint(eager=True)
    finally:
        if keep_partitioning:
            spark.conf.set("spark.sql.adaptive.enabled", previous)
        df.unpersist()


def written_and_cached(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root, read it back and cache it.

    Writing cuts the lineage and makes the table durable; the cached read
    gives fast columnar scans for tables that are scanned many times.  A
    lost executor rebuilds its cached blocks from the Parquet files.  With
    ``partition_by`` the cached table is hash-partitioned on those columns
    (session shuffle partition count), which later joins and aggregations
    on the same keys reuse without a shuffle.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    if partition_by:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        back = back.repartition(parts, *partition_by)
    back = back.persist(StorageLevel.MEMORY_AND_DISK)
    back.count()
    return back


@contextmanager
def files_kept_open(spark: SparkSession, n: int = 50) -> Iterator[None]:
    """Let a task that writes partitioned files keep ``n`` of them open.

    Rows are then written in the order they come in; a task with more
    partitions than that sorts the remaining rows by partition.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(name)
    spark.conf.set(name, str(n))
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it below ``max_rows``.

    Above the bound the plain DataFrame is returned, and the join falls back
    to a shuffle join (which adaptive execution may still turn into a
    broadcast once it has measured the real size).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def files_state(spark: SparkSession, path: str) -> tuple | None:
    """Changes whenever a file under ``path`` is added, removed or rewritten; null when nothing is there.

    Spark lists the files; their content is not read.
    """
    if not path_exists(spark, path):
        return None
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return tuple(files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when absent)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A session tuned for one machine: adaptive execution on, UI off, UTC.

    On a cluster use the cluster's own session; it must name a shared
    ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("popstrat")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def file_stream(spark: SparkSession, schema, path: str) -> DataFrame:
    """A Parquet file stream over ``path``: a folder, or one file named in its folder.

    The file source watches folders; a single file is watched through its
    parent folder with a name filter.
    """
    reader = spark.readStream.schema(schema)
    if path_exists(spark, path) and not is_directory(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent or "/")
    return reader.parquet(path)
