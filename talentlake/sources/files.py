"""File listing and scratch directory utilities for any file system that Spark supports."""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Write option that forces a `_SUCCESS` marker, even on clusters that disable it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`. PySpark has no public API for listing files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise `FileNotFoundError` if `path` does not exist, using `what` to describe the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory at `path` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_completed_partitions(spark: SparkSession, parent: str, key: str) -> list[str]:
    """Return the sorted values of the `key=value` partitions in `parent` that have a `_SUCCESS` marker."""
    markers = glob_paths(spark, f"{parent}/{key}=*/_SUCCESS")
    return sorted(marker.split("/")[-2].removeprefix(f"{key}=") for marker in markers)


def to_glob_pattern(path: str) -> str:
    """Return a glob that matches only `path`. A streaming file source accepts a single file only as a glob."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share for intermediate results: `spark.checkpoint.dir`.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="talentlake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/talentlake/{label}-{uuid.uuid4().hex}"


class OwnedFolder:
    """A directory that the current run created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{path} was not made by this run")
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_part(self, name: str) -> None:
        """Delete a subdirectory written by the current run."""
        self._system.delete(self._location.suffix(f"/{name}"), True)

    def publish_as(self, name: str) -> None:
        """Rename the completed directory within its parent so that it becomes visible to readers atomically."""
        target = self._location.getParent().suffix(f"/{name}")
        if self._system.exists(target) or not self._system.rename(
            self._location, target
        ):
            raise FileExistsError(f"{self.path} could not be renamed to {name}")

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    folder = OwnedFolder(spark, new_folder_path(spark, "scratch"))
    folder.remove_at_exit()
    return folder.path
