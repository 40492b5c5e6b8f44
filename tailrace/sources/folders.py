"""Folders on the cluster's file system, and the protocol used to publish all output.

Output is written to a hidden `StagingFolder` and then renamed into place. The rename is atomic
and fails if the target exists, which gives all-or-nothing visibility, safe retries and conflict
detection between concurrent writers. The file system must support atomic folder renames.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any, Self

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tailrace.errors import StagedFailure
from tailrace.session import new_scratch_path


class Folder:
    """A path on any file system accessible through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object, within: Folder | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # Looking up the file system takes several calls into the JVM, so subfolders share it.
        self._within = path if isinstance(path, Folder) else within

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self)

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(self.spark, posixpath.dirname(self.path) or ".")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def create(self) -> Self:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with `prefix`."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._file_system.getContentSummary(self._location).getLength()

    def touch(self) -> None:
        """Set the modification time to now."""
        self._file_system.setTimes(self._location, round(1_000 * time.time()), -1)

    def idle_seconds(self) -> float:
        """Return the seconds since the last modification, or 0 if the path does not exist."""
        try:
            mtime_ms = self._file_system.getFileStatus(
                self._location
            ).getModificationTime()
        except Py4JJavaError as error:
            if "FileNotFoundException" not in str(error):
                raise
            return 0
        return max(time.time() - mtime_ms / 1_000, 0) if mtime_ms else 0

    def read_bytes(self, name: str) -> bytes:
        """Read a small file in this folder."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file in this folder."""
        return json.loads(self.read_bytes(name))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file. Unlike publishing, this is not atomic."""
        stream = self._file_system.create((self / name)._location, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        if not (self / name).exists():
            self.write_bytes(name, b"")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read this path as Parquet, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to this path as a new Parquet table and read it back."""
        df.write.parquet(self.path)
        return self.read(df.schema)

    @contextmanager
    def holding(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize `df` in a staging folder and yield it. The folder is deleted on exit."""
        with self.draft() as stage:
            yield stage.save(df)

    def draft(self) -> StagingFolder:
        """Return a new staging folder under this one, hidden from Spark's readers."""
        return StagingFolder(self)

    @cached_property
    def _location(self) -> JavaObject:
        return self._path_class(self.path)

    @cached_property
    def _path_class(self) -> JavaClass:
        return (
            self._within._path_class
            if self._within
            else self._java("org.apache.hadoop.fs.Path")
        )

    @cached_property
    def _file_system(self) -> JavaObject:
        if self._within:
            return self._within._file_system
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)


class StagingFolder(Folder):
    """A randomly named folder created by this process, which never deletes any other folders.

    When used as a context manager, it is deleted on exit unless it was published.
    """

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent}/_drafts/{uuid.uuid4().hex}", parent)
        self._published: Folder | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if self._published is None and exc_type is not StagedFailure:
            self.remove()

    def write_json(self, name: str, content: Any) -> None:
        """Create or overwrite a small JSON file."""
        self.write_bytes(name, json.dumps(content).encode())

    def publish(self, target: Folder) -> bool:
        """Rename this folder to `target`. If `target` exists, do nothing and return False."""
        renamed = _rename_if_absent(self, target)
        if renamed:
            self._published = target
        return renamed

    def publish_part(self, name: str, target: Folder) -> bool:
        """Like `publish`, but for a single subfolder."""
        return _rename_if_absent(self / name, target)

    def remove(self, subpath: str = "") -> None:
        """Delete this folder, or `subpath` within it, at its staged or published location."""
        self._file_system.delete(((self._published or self) / subpath)._location, True)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a new folder under the cluster's shared checkpoint directory."""
    return Folder(spark, new_scratch_path(spark, prefix))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer knows to be empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*null_cols).filter(lit(False))


def _rename_if_absent(source: Folder, target: Folder) -> bool:
    """Rename without overwriting. Returns False if `target` exists."""
    if target.exists():
        return False
    file_system = source._file_system
    file_system.mkdirs(target._location.getParent())
    src, dst = (
        file_system.makeQualified(folder._location) for folder in (source, target)
    )
    cause = None
    try:
        if _rename_exclusive(source, src, dst):
            return True
    except Py4JJavaError as error:
        cause = error
    if source.exists() and target.exists():
        return False
    raise OSError(f"could not rename {source} to {target}") from cause


def _rename_exclusive(source: Folder, src: JavaObject, dst: JavaObject) -> bool:
    """Rename using the API that is safest when processes race for the same target.

    If the target exists, `FileSystem.rename` moves the source *into* it, or on a local disk
    copies it there. Local paths therefore use the operating system's rename. Other paths use
    `FileContext`, which rejects an existing target, if the file system supports it.
    """
    if src.toUri().getScheme() == "file":
        file_class = source._java("java.io.File")
        return file_class(src.toUri()).renameTo(file_class(dst.toUri()))
    conf = source._file_system.getConf()
    if not conf.get(f"fs.AbstractFileSystem.{src.toUri().getScheme()}.impl"):
        return source._file_system.rename(src, dst)
    context = source._java("org.apache.hadoop.fs.FileContext").getFileContext(
        src.toUri(), conf
    )
    option_type = source._java("org.apache.hadoop.fs.Options$Rename")
    context.rename(
        src, dst, source.spark.sparkContext._gateway.new_array(option_type, 0)
    )
    return True
