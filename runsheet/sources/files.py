"""Small-file operations through Spark's Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system containing ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = self._hadoop_class("Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders matching a glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in matches]

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, path: str, text: str) -> None:
        """Write a small file by renaming a temporary file. This is atomic if renames are atomic."""
        # Bypass local checksums: the sidecar file cannot be renamed atomically with the data file.
        is_local = self._fs.getUri().getScheme() == "file"
        fs = self._fs.getRawFileSystem() if is_local else self._fs
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, target_path):
            self._rename_over(temp_path, target_path)

    def delete_folder(self, path: str) -> None:
        """Delete a folder recursively."""
        self._fs.delete(self._path(path), True)
        self._fs.cancelDeleteOnExit(self._path(path))

    def delete_folder_on_exit(self, path: str) -> None:
        """Mark an existing folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(path))

    def _rename_over(self, source: object, target: object) -> None:
        """Rename onto an existing file, which HDFS only supports through the FileContext API."""
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop_class("FileContext")
        context.getFileContext(self._fs.getUri(), self._fs.getConf()).rename(
            source, target, options
        )

    def _hadoop_class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")
