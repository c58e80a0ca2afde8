"""Metadata file I/O and listings on any Hadoop-compatible file system: HDFS, S3, local disk."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop file system for `root`. For metadata only; use Spark for table data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str, written_until: int | None = None) -> list[str]:
        """Return sorted matching paths, excluding any modified after `written_until` (epoch ms)."""
        matches = self._system.globStatus(self._path(pattern)) or []
        if written_until is not None:
            matches = (
                match
                for match in matches
                if match.getModificationTime() <= written_until
            )
        return sorted(match.getPath().toString() for match in matches)

    def newest_change(self, pattern: str) -> int:
        """Return the latest modification time of matching paths (epoch ms), or 0 if none match."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return max((match.getModificationTime() for match in matches), default=0)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent.rstrip('/')}/txwatch-{uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return self.qualified(temp_dir)

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Atomically write `content` to a new JSON file."""
        staging_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.commit(staging_path, path)

    def commit(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        if self.exists(path) or not self._system.rename(
            self._path(staging_path), self._path(path)
        ):
            raise FileExistsError(path)
