"""Hadoop FileSystem helpers that work on local disks, HDFS and object stores."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(self._configuration)

    def contains(self, name: str) -> bool:
        """Return whether the relative path exists."""
        return self._fs.exists(self._child(name))

    def subfolders(self) -> list[str]:
        """Return sorted subdirectory names, excluding those Spark's readers treat as hidden."""
        statuses = self._fs.globStatus(self._child("[^_.]*")) or []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def require_outside(self, path: str) -> None:
        """Raise if this directory is ``path`` or under it, where output would be read as input."""
        output_uri, input_uri = (
            f"{fs_path.getFileSystem(self._configuration).makeQualified(fs_path)}".rstrip(
                "/"
            )
            + "/"
            for fs_path in map(self._hadoop_path, (self.path, path))
        )
        if output_uri.startswith(input_uri):
            raise ValueError(
                f"the output {self.path} must lie outside the input {path}"
            )

    def subfolders_holding(self, folder_glob: str, name: str) -> list[str]:
        """Return the names of subdirectories that match the glob and contain ``name``."""
        statuses = self._fs.globStatus(self._child(f"{folder_glob}/{name}")) or []
        return [status.getPath().getParent().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_files(self, subfolder: str, glob: str, target: "Folder") -> None:
        """Move matching files from a subdirectory to ``target``, preserving relative paths."""
        self._fs.mkdirs(target._child(subfolder))
        depth = len(f"{subfolder}/{glob}".split("/"))
        for status in self._fs.globStatus(self._child(f"{subfolder}/{glob}")) or []:
            source = status.getPath()
            dest = target._child("/".join(source.toString().split("/")[-depth:]))
            self._fs.mkdirs(dest.getParent())
            if self._fs.exists(dest) or not self._fs.rename(source, dest):
                raise OSError(f"can't move {source.toString()} to {dest.toString()}")

    def change_endings(self, old_suffix: str, new_suffix: str) -> None:
        """Rename files ending in ``old_suffix`` to end in ``new_suffix``."""
        for status in self._fs.listStatus(self._hadoop_path(self.path)):
            source = status.getPath()
            dest = self._child(source.getName().removesuffix(old_suffix) + new_suffix)
            if source.getName().endswith(old_suffix) and not self._fs.rename(
                source, dest
            ):
                raise OSError(f"can't move {source.toString()} to {dest.toString()}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Create a subdirectory with ``write_fn`` unless it exists, and return its path.

        Output goes to a hidden staging directory that is then renamed. Where renames are atomic, an
        interrupted run leaves no partial output for readers to see or a rerun to treat as complete.
        """
        if not self.contains(name):
            staging_name = f"_draft-{uuid.uuid4().hex}"
            dest = self._child(name)
            write_fn(f"{self.path}/{staging_name}")
            self._fs.mkdirs(dest.getParent())
            if self.contains(name) or not self._fs.rename(
                self._child(staging_name), dest
            ):
                raise OSError(f"can't publish {self.path}/{name}")
        return f"{self.path}/{name}"

    def claim(self, name: str) -> Callable[[], None]:
        """Create a subdirectory and return a cleanup callback that deletes it.

        The callback is a no-op if the subdirectory already existed, so it only ever deletes a
        directory created by this call.
        """
        if self.contains(name):
            return lambda: None
        created_dir = self._child(name)
        self._fs.mkdirs(created_dir)
        return lambda: self._fs.delete(created_dir, True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
