"""Metadata operations on any file system that Spark can access. Never reads or writes table data."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """List the names in a folder in sorted order, excluding those Spark treats as hidden."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        fs, hadoop_path = self._resolve(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def delete(self, folder: str) -> None:
        fs, hadoop_path = self._resolve(folder)
        fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
