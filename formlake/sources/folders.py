"""File operations for table storage on any Hadoop-compatible file system."""

from __future__ import annotations

import secrets
from urllib.parse import unquote

from pyspark.sql import SparkSession


def build_commit_options() -> dict[str, str]:
    """Return per-write committer options that distinguish a completed write from an incomplete one."""
    return {
        # Override the cluster default, since Folder.is_committed relies on the _SUCCESS marker.
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        # Use a unique attempt directory, or the commit would include files left by a killed write.
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30)),
    }


class Folder:
    """A path on HDFS, an object store or the local disk. It need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_committed(self) -> bool:
        """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def rename_to(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not exist."""
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"{self.path} can't be renamed to {target.path}.")

    def copy_into(self, parent: Folder) -> None:
        """Copy the directory into ``parent``, keeping its name. Intended for small directories."""
        parent.create()
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        delete_source = False
        overwrite = True
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        file_util.copy(
            *self._resolve(), *parent._resolve(), delete_source, overwrite, hadoop_conf
        )

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Schedule the directory for deletion on application exit."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def absolute(self) -> Folder:
        """Return a Folder with the fully qualified URI, which the catalog requires for table locations."""
        fs, path = self._resolve()
        return Folder(self._spark, fs.makeQualified(path).toString())

    def is_at(self, location: str) -> bool:
        """Return whether a location reported by the catalog resolves to this directory."""
        return unquote(Folder(self._spark, location).absolute().path) == unquote(
            self.absolute().path
        )

    def as_literal(self) -> str:
        """Return the path as an escaped SQL string literal."""
        return "'{}'".format(self.path.replace("\\", "\\\\").replace("'", "\\'"))

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


class Marker:
    """A counter and a label, stored in the name of a directory's only entry and updated by a single rename."""

    def __init__(self, folder: Folder):
        self._folder = folder

    @property
    def count(self) -> int:
        """The number of times the marker has been advanced."""
        return self._read()[0]

    @property
    def label(self) -> str:
        """The latest label, or an empty string if the marker has never been advanced."""
        return self._read()[1]

    def advance(self, label: str = "") -> int:
        """Increment the counter, store ``label`` and return the new count."""
        count, previous_label = self._read()
        entry = self._folder / f"{count + 1}_{label}"
        if count:
            (self._folder / f"{count}_{previous_label}").rename_to(entry)
        else:
            entry.create()
        return count + 1

    def _read(self) -> tuple[int, str]:
        entries = (name.split("_", 1) for name in self._folder.names())
        return max(((int(count), label) for count, label in entries), default=(0, ""))
