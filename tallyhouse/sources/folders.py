"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substr, url_decode


def listed_uris(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a ``uri`` column without passing the paths through Python."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


class Folder:
    """A folder accessed with the session's Hadoop configuration. Entry names are relative paths."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(self._path(root))

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, percent-encoded like the file URIs Spark reports."""
        return self._root.toUri().toString()

    def locate(self, name: str) -> str:
        """Return an entry's fully qualified path for use with readers and writers."""
        return self._entry(name).toString()

    def relative(self, uri: Column) -> Column:
        """Convert a column of full, percent-encoded URIs to paths relative to this folder.

        Do not use regular expressions here. Spark evaluates this during planning, loads are planned
        concurrently, and Spark's regex expressions hold state that would be shared across threads.
        """
        root_prefix = self.uri.replace(":///", ":/").rstrip("/") + "/"
        encoded_path = substr(
            replace(uri, lit(":///"), lit(":/")), lit(len(root_prefix) + 1)
        )
        return url_decode(replace(encoded_path, lit("+"), lit("%2B")))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, name: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        ]

    def holds_anything(self) -> bool:
        return len(self._matching("*")) > 0

    def literal_pattern(self, name: str) -> str:
        """Return an entry's full path, escaping glob characters so readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.locate(name))

    def hidden_entries(self) -> tuple[list[str], list[str]]:
        """Recursively list the folders and files whose base names start with ``_`` or ``.``."""
        folders, files, parent_glob = [], [], ""
        while len(self._matching(f"{parent_glob}*")) > 0:
            for status in self._matching(f"{parent_glob}[_.]*"):
                name = (
                    status.getPath()
                    .toString()
                    .removeprefix(self._root.toString())
                    .lstrip("/")
                )
                (folders if status.isDirectory() else files).append(name)
            parent_glob += "*/"
        return folders, files

    def time_and_size(self, name: str) -> tuple[datetime, int]:
        """Return a file's modification time (UTC) and size in bytes."""
        status = self._files.getFileStatus(self._entry(name))
        modified_at = datetime(1970, 1, 1) + timedelta(
            milliseconds=status.getModificationTime()
        )
        return modified_at, status.getLen()

    def create(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising if the target already exists."""
        target = self._entry(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._entry(name), target
        ):
            raise FileExistsError(f"another job wrote {target.toString()} first")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Write a text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _matching(self, pattern: str):
        return (
            self._files.globStatus(self._path(f"{self.literal_pattern('.')}/{pattern}"))
            or []
        )

    def _entry(self, name: str):
        return self._path(self._root, name)
