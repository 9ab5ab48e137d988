"""File-system calls for publishing packages, through Hadoop's FileSystem.

Only metadata operations and small sidecar files go through here; record data
is always written and read by Spark tasks.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    length: int
    is_dir: bool


class HadoopFS:
    """Thin access to the Hadoop FileSystem of a path, via the session's JVM."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def qualify(self, path: str) -> str:
        p = self._path(path)
        return str(self._fs(path).makeQualified(p))

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list(self, path: str) -> list[FileEntry]:
        """Entries directly inside a folder; empty when it does not exist."""
        if not self.exists(path):
            return []
        out = []
        for st in self._fs(path).listStatus(self._path(path)):
            p = st.getPath()
            out.append(FileEntry(str(p), p.getName(), int(st.getLen()), bool(st.isDirectory())))
        return out

    def rename(self, src: str, dst: str) -> None:
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete(self, path: str, recursive: bool = False) -> None:
        self._fs(path).delete(self._path(path), recursive)

    def write_text(self, path: str, text: str, overwrite: bool = False, encoding: str = "utf-8") -> None:
        """Create a small file; fails when it exists unless ``overwrite``."""
        out = self._fs(path).create(self._path(path), overwrite)
        try:
            out.write(bytearray(text.encode(encoding)))
        finally:
            out.close()

    def commit_text(self, path: str, text: str) -> None:
        """Create a small file that readers see whole or not at all; fails when it exists."""
        if self.exists(path):
            raise FileExistsError(path)
        folder, name = path.rsplit("/", 1)
        partial = f"{folder}/_{name}-{uuid.uuid4().hex}"
        self.write_text(partial, text)
        self.rename(partial, path)

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs(path).open(self._path(path))
        try:
            length = int(self._fs(path).getFileStatus(self._path(path)).getLen())
            buf = self._jvm.java.io.ByteArrayOutputStream()
            self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 65536, False)
            data = bytes(buf.toByteArray())
            return data[:length] if length else data
        finally:
            stream.close()
