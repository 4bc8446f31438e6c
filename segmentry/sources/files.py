"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


class MissingInputError(ValueError):
    """Raised when a required input table or file does not exist."""


@contextmanager
def require_input(what: str, path: str) -> Iterator[None]:
    """Convert Spark's ``PATH_NOT_FOUND`` into a ``MissingInputError`` that names the input."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"no {what} at {path}") from error
        raise


class WorkingFolder(NamedTuple):
    """A temporary folder for the current run and its cleanup callback."""

    path: str
    remove: Callable[[], bool]


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that accepts string paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("Path")

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.isDirectory(hadoop_path)

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under ``path``, or 0 if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def depth(self, path: str) -> int:
        """Return the depth of ``path`` from the file system root."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).depth()

    def names(self, folder: str) -> list[str]:
        """List a folder's entries, excluding marker and hidden files. Empty if it is missing."""
        fs, hadoop_path = self._resolve(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_match(self, pattern: str) -> str | None:
        """Return the first path that matches a glob pattern, or None if there is no match."""
        fs, hadoop_path = self._resolve(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[0].getPath().toString() if matches else None

    def move(self, source: str, target: str) -> None:
        """Rename a file, overwriting any existing file at ``target``."""
        fs, target_path = self._resolve(target)
        if fs.isDirectory(target_path):
            raise IsADirectoryError(target)
        if not fs.rename(self._path(source), target_path):
            rename_enum = self._hadoop("Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop("FileContext").getFileContext(
                fs.getUri(), self._settings
            )
            context.rename(self._path(source), target_path, options)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> str:
        """Read the first line of a UTF-8 file, without the line terminator."""
        fs, hadoop_path = self._resolve(path)
        java_io = self._spark._jvm.java.io
        reader = java_io.BufferedReader(
            java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
        )
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def new_folder(self, prefix: str) -> WorkingFolder:
        """Return a unique folder path and its cleanup callback.

        These are the only folders that callers can delete through this class.
        """
        path = prefix + uuid.uuid4().hex
        fs, hadoop_path = self._resolve(path)
        return WorkingFolder(path, partial(fs.delete, hadoop_path, True))

    def passing_folder(self, prefix: str) -> str:
        """Create a uniquely named temporary folder that is deleted when the application exits."""
        path = prefix + uuid.uuid4().hex
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path
