"""File utilities that use the Hadoop FileSystem API to support any file system Spark can read."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, make_valid_utf8, xxhash64

from pennytrail.schema import empty_table, ensure_columns

_TEXT_FILES_SCHEMA = (
    "path STRING, account_id BIGINT, modified_at TIMESTAMP_NTZ, text STRING"
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subfolder names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file on the driver."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as Spark would resolve it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def signature(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Fingerprint the data files under `path` by path, size and modification time.

    For a folder, Spark lists the files and hashes their metadata without reading their contents.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return status.getLen(), status.getModificationTime()
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return tuple(files_df.agg(count("*"), digest).first())


def read_text_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read each matching UTF-8 file as a row of `path`, `account_id`, `modified_at` and `text`.

    `account_id` is null unless the files are in `account_id=<id>` partition folders.
    """
    if not exists(spark, path):
        return empty_table(spark, _TEXT_FILES_SCHEMA)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(path))
    )
    return ensure_columns(files_df, ["account_id"]).select(
        "path",
        col("account_id").cast("bigint"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        make_valid_utf8(col("content").cast("string")).alias("text"),
    )


class ExclusiveFolder:
    """A folder that only this process writes to. It must not already exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)

    def until_exit(self) -> ExclusiveFolder:
        """Create the folder and register it for deletion on process exit."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        return self

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file to the folder."""
        temp = self._location.suffix(f"/{name}.draft")
        target = self._location.suffix(f"/{name}")
        with closing(self._system.create(temp)) as stream:
            stream.write(text.encode())
        if not self._system.rename(temp, target):
            raise OSError(f"Could not write {target}")

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only the given subfolder."""
        self._system.delete(self._location.suffix(f"/{subfolder}"), True)
