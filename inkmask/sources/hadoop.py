"""Path operations through the Hadoop FileSystem that Spark itself uses for each path."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme, so that it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or a folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a file exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def find_nearest_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it exists, otherwise its nearest existing ancestor."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    while hadoop_path.getParent() is not None and not file_system.exists(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toString()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist. Intended for small folders."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot make a folder at {path}")


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a new folder that is deleted when the application exits, and return its path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot make a new folder at {path}")
    file_system.deleteOnExit(hadoop_path)
    return path


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this application."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


class HadoopFolder:
    """The subset of the :mod:`inkmask.sources.folders` interface needed to commit to a JVM-only file system."""

    writes_at_offsets = False

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._file_system = _resolve_hadoop_path(spark, root)[0]

    def entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        listing = self._file_system.listStatus(self._path(folder))
        return (
            (status.getPath().getName(), status.isDirectory()) for status in listing
        )

    def is_folder(self, path: str) -> bool:
        return self._file_system.isDirectory(self._path(path))

    def size(self, path: str) -> int | None:
        hadoop_path = self._path(path)
        return (
            self._file_system.getFileStatus(hadoop_path).getLen()
            if self._file_system.isFile(hadoop_path)
            else None
        )

    def write(self, path: str, content: bytes) -> None:
        with self._drafted(path) as stream:
            stream.write(bytearray(content))

    def splice(self, parts: Sequence[str], target: str, offset: int) -> None:
        if offset:
            raise ValueError("A remote file can only be written from its start.")
        copy_bytes = getattr(self._spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with self._drafted(target) as stream:
            for part in parts:
                with closing(self._file_system.open(self._path(part))) as source:
                    copy_bytes(source, stream, 1 << 20)

    def move(self, source: str, target: str) -> None:
        source_path = self._path(source)
        target_path = self._path(target)
        with _translate_java_errors():
            # HDFS and object stores replace an existing file only with an explicit OVERWRITE option.
            if self._file_system.exists(target_path):
                rename_enum = getattr(
                    self._spark._jvm, "org.apache.hadoop.fs.Options$Rename"
                )
                options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
                options[0] = rename_enum.OVERWRITE
                get_file_context = getattr(
                    self._spark._jvm, "org.apache.hadoop.fs.FileContext"
                ).getFileContext
                get_file_context(
                    self._file_system.getUri(), self._file_system.getConf()
                ).rename(source_path, target_path, options)
            elif not self._file_system.rename(source_path, target_path):
                raise OSError(f"Cannot move {source}")

    def duplicate(self, source: str, target: str) -> None:
        if self.size(target) is None:
            self.splice([source], target, 0)

    def remove(self, path: str) -> None:
        with _translate_java_errors():
            self._file_system.delete(self._path(path), False)

    def _path(self, path: str) -> JavaObject:
        return _resolve_hadoop_path(self._spark, f"{self._root}/{path}")[1]

    @contextmanager
    def _drafted(self, path: str) -> Iterator[JavaObject]:
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.partial"
        try:
            with _translate_java_errors(), closing(
                self._file_system.create(self._path(temp_path))
            ) as stream:
                yield stream
            self.move(temp_path, path)
        except OSError:
            self.remove(temp_path)
            raise


@contextmanager
def _translate_java_errors() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        raise OSError(error.java_exception.toString()) from error


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
