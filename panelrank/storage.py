"""Shared storage: working folders, intermediate tables and small files.

All paths go through the Hadoop FileSystem API, so they may point to HDFS or an object store.
"""

import logging
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark's file listings skip names that start with an underscore.
_OWNERSHIP_MARKERS = "_claims"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Write in chunks, since passing bytes to the JVM takes several times their size in memory.
_BYTES_PER_CALL = 1 << 20

_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")
# Concurrent actions may claim the same output, and HDFS allows only one writer for its marker file.
_claim_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelrank-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/panelrank/{purpose}-{uuid.uuid4().hex}"
    )


def get_application_folder(spark: SparkSession, name: str) -> str:
    """Return a path in the shared folder that is the same for all jobs of this application."""
    return f"{get_shared_folder(spark).rstrip('/')}/panelrank/{spark.sparkContext.applicationId}/{name}"


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, job_name: str
) -> str:
    """Return ``output_folder`` if given, otherwise a new path in the shared folder."""
    folder = output_folder or new_folder_path(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as an intermediate Parquet table in the shared folder.

    The result survives executor loss, supports column pruning, and has accurate size statistics
    for Spark's broadcast decisions. It is deleted when the enclosing :func:`intermediate_scope`
    exits or, if there is none, when the application ends.
    """
    spark = df.sparkSession
    folder = new_folder_path(spark, "intermediate")
    df.write.parquet(folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    _scoped_tables.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def intermediate_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables :func:`materialize` created in the block. For long-running jobs."""
    table_paths: list[str] = []
    token = _scoped_tables.set(table_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for folder in table_paths:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


class RollingCheckpoint:
    """A series of checkpoints in the shared folder, of which only the latest is kept.

    Spark itself keeps every checkpoint, or at best removes it after garbage collection. Partial
    files from a failed checkpoint are not cleaned up, since Spark never exposes their path.
    """

    def __init__(self) -> None:
        self._latest: tuple[SparkSession, str] | None = None

    def take(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, keeping partitions and row order, then delete the previous checkpoint."""
        get_shared_folder(df.sparkSession)
        checkpointed_df = df.checkpoint()
        self.close()
        checkpoint_path = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._latest = df.sparkSession, checkpoint_path
        return checkpointed_df

    def take_rdd(self, spark: SparkSession, cached_rdd: RDD) -> None:
        """Checkpoint a cached RDD that no job has used yet, then delete the previous checkpoint."""
        get_shared_folder(spark)
        cached_rdd.checkpoint()
        cached_rdd.count()
        self.close()
        self._latest = spark, cached_rdd.getCheckpointFile()

    def close(self) -> None:
        """Delete the latest checkpoint. Its DataFrame can no longer be read."""
        if self._latest is not None:
            file_system, path = resolve_hadoop_path(*self._latest)
            file_system.delete(path, True)
            self._latest = None


class TaskFolders:
    """Numbered folders for task output files, under a unique root in the shared folder.

    Tasks use local file I/O, so the shared folder must be mounted locally (see ``is_mounted``).
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._file_system, root = resolve_hadoop_path(
            spark, new_folder_path(spark, purpose)
        )
        self._root = self._file_system.makeQualified(root)
        self._mount = self._root.toUri().getPath()
        self._made: set[int] = set()
        self.is_mounted = self._file_system.getUri().getScheme() == "file"

    def new(self, folder_id: int) -> str:
        """Register a folder and return the local path at which tasks may create it."""
        self._made.add(folder_id)
        return f"{self._mount}/{folder_id}"

    def keep_only(self, folder_ids: set[int]) -> None:
        """Delete all registered folders except those in ``folder_ids``."""
        for folder_id in self._made - folder_ids:
            self._file_system.delete(self._root.suffix(f"/{folder_id}"), True)
        self._made &= folder_ids

    def close(self) -> None:
        """Delete the root folder and everything in it."""
        self._file_system.delete(self._root, True)


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Claim and return the path of the output ``name`` in ``folder``, so reruns may overwrite it.

    The first call writes an ownership marker. An existing path without that marker belongs to
    another writer, and raises ``FileExistsError`` instead of being overwritten.
    """
    path = f"{folder}/{name}"
    marker_path = f"{folder}/{_OWNERSHIP_MARKERS}/{name}"
    with _claim_lock:
        if exists(spark, marker_path):
            return path
        if exists(spark, path):
            raise FileExistsError(
                f"{path} is not an output of these jobs; choose another folder"
            )
        write_text(spark, marker_path, "")
    return path


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame as the Parquet table ``name`` in ``folder`` and read it back."""
    path = claim_output_path(df.sparkSession, folder, name)
    df.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(
    df: DataFrame, folder: str, name: str, partition_column: str
) -> None:
    """Write to the table ``name`` using dynamic partition overwrite on ``partition_column``."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        claim_output_path(df.sparkSession, folder, name),
        "overwrite",
        partitionBy=partition_column,
    )


class OwnedTables:
    """Creates tables in a folder. An instance can delete only the tables it wrote."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._made: dict[str, str] = {}

    def write(self, df: DataFrame, name: str, partition_column: str) -> DataFrame:
        """Write a DataFrame as a partitioned table and read it back. The table must not exist yet."""
        location = f"{self._folder}/{name}"
        df.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(
            location, partitionBy=partition_column
        )
        self._made[name] = location
        return self._spark.read.schema(df.schema).parquet(location)

    def discard(self, name: str) -> None:
        """Delete the table if this instance wrote it."""
        if name in self._made:
            file_system, path = resolve_hadoop_path(self._spark, self._made.pop(name))
            file_system.delete(path, True)


def list_partition_values(
    spark: SparkSession, folder: str, partition_column: str
) -> dict[str, list[str]]:
    """Return the values of ``partition_column`` for each table in ``folder``."""
    file_system, pattern = resolve_hadoop_path(
        spark, f"{folder}/*/{partition_column}=*"
    )
    values = defaultdict(list)
    for status in file_system.globStatus(pattern) or []:
        table, partition = status.getPath().toString().split("/")[-2:]
        values[table].append(partition.removeprefix(f"{partition_column}="))
    return values


def is_table_committed(spark: SparkSession, folder: str, name: str) -> bool:
    """Check for the ``_SUCCESS`` marker that :func:`write_table` writes on completion."""
    return exists(spark, f"{folder}/{name}/_SUCCESS")


def list_committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the tables in ``folder`` that have a ``_SUCCESS`` marker."""
    file_system, pattern = resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    file_system, path = resolve_hadoop_path(spark, target)
    if file_system.exists(path):
        raise FileExistsError(target)
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, such as a model or a list of names."""
    _write_bytes(spark, location, text.encode())


def distribute_file(spark: SparkSession, purpose: str, content: bytes) -> str:
    """Distribute a file to all current and future executors through the shared folder.

    Returns the file name that tasks pass to ``SparkFiles.get``.
    """
    location = new_folder_path(spark, purpose)
    _write_bytes(spark, location, content)
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.deleteOnExit(path)
    spark.sparkContext.addFile(file_system.makeQualified(path).toString())
    return path.getName()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a file written by :func:`write_text`."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        raise FileNotFoundError(location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        for start in range(0, len(content), _BYTES_PER_CALL):
            stream.write(content[start : start + _BYTES_PER_CALL])
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
