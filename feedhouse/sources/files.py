"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so a path can be any location Spark can write to:
a local directory, ``hdfs://`` or ``s3a://``.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileStore:
    """Wrapper for the Hadoop file system containing ``root``. Every method takes full paths."""

    def __init__(self, spark: SparkSession, root: str):
        self._context = spark.sparkContext
        self._settings = self._context._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")
        self._fs = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and authority, for use outside the JVM."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path(directory))
        )
        # Fetching one string from the JVM is much faster than several Py4J calls per entry.
        listing = self._context._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(posixpath.basename(path) for path in listing.splitlines())

    def children(self, directory: str) -> list[str]:
        """Return sorted child paths, excluding the hidden entries that Spark's readers ignore."""
        return [
            f"{directory}/{name}"
            for name in self.names(directory)
            if name[0] not in "._"
        ]

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Rename a complete file over ``target``, so readers never see a partial write."""
        rename = self._hadoop("fs.Options$Rename")
        options = self._context._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        context = self._hadoop("fs.FileContext").getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)

    def read_json(self, path: str) -> dict:
        """Read a small JSON document."""
        with closing(self._fs.open(self._path(path))) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, path: str, document: dict, overwrite: bool = False) -> None:
        """Write a small JSON document atomically."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_{uuid.uuid4().hex}.draft"
        )
        self.write_text(temp_path, json.dumps(document, ensure_ascii=False) + "\n")
        try:
            (self.replace if overwrite else self.move)(temp_path, path)
        except OSError:
            self._fs.delete(self._path(temp_path), False)
            raise

    def write_text(self, path: str, text: str) -> None:
        """Write a short string to a new UTF-8 file."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def can_join_files(self, directory: str) -> bool:
        """Return whether the file system can concatenate files by relinking blocks, like HDFS."""
        return self._fs.hasPathCapability(
            self._path(directory), "fs.capability.paths.concat"
        )

    def join_files(self, parts: Sequence[str], target: str) -> None:
        """Concatenate files from one directory into a new file in the same directory.

        Concatenating more than one file requires ``can_join_files``.
        """
        if len(parts) == 1:
            self.move(parts[0], target)
            return
        part_paths = self._context._gateway.new_array(self._path, len(parts))
        part_paths[:] = [self._path(part) for part in parts]
        self.write_text(target, "")
        self._fs.concat(self._path(target), part_paths)

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        directory = self._new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def temporary_folder(
        self, parent: str, prefix: str, keep_on_error: bool = False
    ) -> Iterator[str]:
        """Create a directory under ``parent`` and delete it when the context exits."""
        directory = self._new_folder(parent, prefix)
        skip_cleanup = keep_on_error
        try:
            yield directory
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._fs.delete(self._path(directory), True)

    def _new_folder(self, parent: str, prefix: str) -> str:
        directory = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(directory)
        return directory

    def _hadoop(self, class_name: str) -> JavaObject:
        return getattr(self._context._jvm, f"org.apache.hadoop.{class_name}")
