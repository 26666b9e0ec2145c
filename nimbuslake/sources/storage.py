"""File-system helpers on the Hadoop FileSystem API, so paths may be local,
HDFS or an object store, plus the shared working folder of a session.

Only metadata operations (list, rename, delete, small marker files) go through
the driver; data always moves through Spark tasks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Intermediate tables, snapshots and stream checkpoints are written under it,
    so they survive the loss of any executor."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the working root, unique to this call."""
    return f"{work_root(spark)}/nimbuslake/{name}-{uuid.uuid4().hex[:12]}"


def _move_local_tree(src: str, dst: str, suffix: str) -> None:
    """``Files.move_tree`` without a call to the JVM for each of many small folders."""
    if not os.path.exists(dst):
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        os.rename(src, dst)
        return
    with os.scandir(src) as entries:
        for e in entries:
            if e.is_dir():
                _move_local_tree(e.path, f"{dst}/{e.name}", suffix)
            elif e.name.endswith(suffix) and not os.path.exists(f"{dst}/{e.name}"):
                os.rename(e.path, f"{dst}/{e.name}")


class LocalFiles:
    """What moves partition folders, on local disks: no call to the JVM and no process for each."""

    def children(self, path: str) -> list[tuple[str, bool]]:
        if not os.path.exists(path):
            return []
        with os.scandir(path) as entries:
            return [(e.name, e.is_dir()) for e in entries]

    def exists(self, path: str) -> bool:
        return os.path.exists(path)

    def rename(self, src: str, dst: str) -> None:
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        os.rename(src, dst)


class Files:
    """Thin wrapper over ``org.apache.hadoop.fs.FileSystem`` for one session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def new_folder(self, parent: str) -> str:
        """A fresh folder under ``parent``, unique to this call."""
        path = f"{parent.rstrip('/')}/{uuid.uuid4().hex[:12]}"
        self.mkdirs(path)
        return path

    def delete(self, path: str) -> None:
        """Recursively delete a path this library created."""
        fs = self._fs(path)
        p = self._path(path)
        if fs.exists(p):
            fs.delete(p, True)

    def rename(self, src: str, dst: str) -> None:
        """Move a file or folder; raises if the file system refuses, which it may only tell by its answer."""
        fs = self._fs(src)
        parent = self._path(dst).getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        if not fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def list_dirs(self, path: str) -> list[str]:
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]

    def children(self, path: str) -> list[tuple[str, bool]]:
        """(name, is_directory) of the entries directly under ``path``."""
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            out.append((st.getPath().getName(), bool(st.isDirectory())))
        return out

    def move_tree(self, src: str, dst: str, suffix: str = ".parquet") -> None:
        """Merge the folder ``src`` into ``dst`` with as few renames as possible.

        A sub-folder missing from ``dst`` moves whole; otherwise the walk goes
        one level down. Data files (``suffix``) already present in ``dst`` are
        left alone, so repeating an interrupted move is safe."""
        local = self.local_path(src), self.local_path(dst)
        if all(local):
            if os.path.exists(local[0]):
                _move_local_tree(*local, suffix)
            return
        fs = self._fs(dst)
        if not fs.exists(self._path(src)):
            return
        if not fs.exists(self._path(dst)):
            self.rename(src, dst)
            return
        for name, is_dir in self.children(src):
            if is_dir:
                self.move_tree(f"{src}/{name}", f"{dst}/{name}", suffix)
            elif name.endswith(suffix) and not fs.exists(self._path(f"{dst}/{name}")):
                self.rename(f"{src}/{name}", f"{dst}/{name}")

    def has_file(self, path: str, suffix: str) -> bool:
        """True as soon as one file under ``path`` ends with ``suffix``."""
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return False
        it = fs.listFiles(p, True)
        while it.hasNext():
            if it.next().getPath().getName().endswith(suffix):
                return True
        return False

    def glob(self, pattern: str) -> list[str]:
        """Paths matching a glob (one listing call, then one call per path)."""
        fs = self._fs(pattern)
        statuses = fs.globStatus(self._path(pattern))
        if statuses is None or len(statuses) == 0:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return [str(paths[i]) for i in range(len(paths))]

    def set_modification_time(self, path: str, epoch_ms: int) -> None:
        self._fs(path).setTimes(self._path(path), int(epoch_ms), -1)

    def write_text(self, path: str, text: str) -> None:
        """Write a small marker or pointer file, replacing any previous one."""
        fs = self._fs(path)
        stream = fs.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str | None:
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def local_path(self, path: str) -> str | None:
        """The path as the operating system knows it, or None on another file system."""
        uri = self._fs(path).makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def for_moves(self, *paths: str) -> tuple[LocalFiles | Files, list[str]]:
        """What to move many folders under ``paths`` with, and the paths as it takes them."""
        local = [self.local_path(p) for p in paths]
        return (LocalFiles(), local) if all(local) else (self, list(paths))

    def qualify(self, path: str) -> str:
        fs = self._fs(path)
        return fs.makeQualified(self._path(path)).toString()
