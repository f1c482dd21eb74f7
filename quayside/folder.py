"""List and rename files within a folder, on any file system that Spark supports."""

import posixpath
import re
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import closing
from functools import cache, partial
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Object stores implement a rename as a copy, so run renames in parallel.
_THREAD_POOL = ThreadPoolExecutor(32)


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._java = partial(_get_java_class, spark._jvm)
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(root).toString().rstrip("/")

    def child(self, relative_path: str) -> str:
        return f"{self.uri}/{relative_path}"

    def holds(self, uri: str) -> bool:
        """Return whether a fully qualified path is this folder or one of its descendants."""
        return f"{self._hadoop_path(uri).toString()}/".startswith(f"{self.uri}/")

    def exists(self, relative_path: str = "") -> bool:
        return self._fs.exists(self._path(relative_path))

    def is_folder(self, relative_path: str = "") -> bool:
        return self._fs.isDirectory(self._path(relative_path))

    def create(self, relative_path: str = "") -> None:
        self._fs.mkdirs(self._path(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """List the direct children visible to Spark's readers; empty if the folder is missing."""
        path = self._path(relative_path)
        if not self._fs.exists(path):
            return []
        # Joining the paths in the JVM takes one Py4J call; iterating takes several per file.
        children = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(path)
        )
        joined = self._java("scala.Predef").genericWrapArray(children).mkString("\0")
        return sorted(filter(_is_visible, map(posixpath.basename, joined.split("\0"))))

    def any_name(self) -> str | None:
        """Return an arbitrary entry of ``names`` without listing the whole folder."""
        names = (status.getPath().getName() for status in self._children(""))
        return next(filter(_is_visible, names), None)

    def size_bytes(self) -> int:
        """Return the total size of all files, including those in subfolders."""
        return self._fs.getContentSummary(self._path("")).getLength()

    def move(self, targets: Mapping[str, str], missing_ok: bool = False) -> None:
        """Rename each file to its target, unless an earlier or concurrent attempt already has.

        Raises if neither the source nor the target exists, unless ``missing_ok`` is set.
        """
        for folder in set(map(posixpath.dirname, targets.values())):
            self.create(folder)
        futures = [
            _THREAD_POOL.submit(self._rename, *pair, missing_ok)
            for pair in targets.items()
        ]
        for future in wait(futures).done:
            future.result()

    def write_text(self, relative_path: str, text: str) -> None:
        self.write_bytes(relative_path, text.encode())

    def write_bytes(self, relative_path: str, data: bytes) -> None:
        """Create a small file. Fails if it exists."""
        with closing(self._fs.create(self._path(relative_path), False)) as stream:
            stream.write(data)

    def read_text(self, relative_path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        try:
            with closing(self._fs.open(self._path(relative_path))) as stream:
                return stream.readAllBytes().decode()
        except Py4JJavaError:
            if self.exists(relative_path):
                raise
            return None

    def _children(self, relative_path: str) -> Iterator[JavaObject]:
        path = self._path(relative_path)
        if self._fs.exists(path):
            statuses = self._fs.listStatusIterator(path)
            while statuses.hasNext():
                yield statuses.next()

    def _rename(self, source: str, target: str, missing_ok: bool) -> None:
        cause = None
        try:
            if self._fs.rename(self._path(source), self._path(target)):
                return
        except Py4JJavaError as error:
            cause = error
        if not self.exists(target) and (self.exists(source) or not missing_ok):
            raise OSError(f"could not move {self.child(source)} to {target}") from cause

    def _path(self, relative_path: str) -> JavaObject:
        return self._hadoop_path(self.child(relative_path))


class ManagedFolder(Folder):
    """A folder with a unique random name, which makes it the only kind the library may delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path(""), True)


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@cache
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)


def _is_visible(name: str) -> bool:
    return name[:1] not in ("", "_", ".")
