"""Access distributor files in the landing zone, from either a folder or an archive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    format_string,
    lit,
    lower,
    octet_length,
    posexplode,
    raise_error,
    sha2,
    struct,
    substring,
    when,
)

from tallyhouse.functions.csv_text import split_fields, split_lines
from tallyhouse.functions.dates import utc_timestamp_to_ntz
from tallyhouse.operators.frames import with_columns_computed_once, create_literal_df
from tallyhouse.sources import chunks, records
from tallyhouse.sources.feeds import FEEDS, LOAD_ERROR_PREFIX, FeedError
from tallyhouse.sources.folders import Folder, listed_uris

ARCHIVE_SCHEMA = "file_path string, landed_at timestamp_ntz, file_text string"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Files up to this size are read by one task, and larger ones in parallel. Results are identical.
MAX_WHOLE_FILE_BYTES = 64 * 1024 * 1024

# Spark's text reader would decompress these, but a file's extension must not affect its content.
COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".lzo",
    ".snappy",
    ".zst",
    ".zstd",
)


@dataclass(frozen=True)
class LandingZone:
    """A set of landed files.

    ``contents`` has one row per file: its ``file_path`` relative to the root, ``landed_at``,
    ``size_bytes`` and ``file_text``. A file is only opened when a query needs its text.
    For folder-backed zones, ``scan_lines`` reads the same files as lines, split into blocks.
    """

    contents: DataFrame
    scan_lines: Callable[[], DataFrame] | None = None
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        root: str,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> LandingZone:
        """Create a zone by recursively listing ``root`` on any file system that Spark can read.

        ``landed_at`` is the file's modification time. Empty files are included, as are folders and
        files whose names start with ``_`` or ``.``, even though Spark's scans skip all of these.
        """
        folder = Folder(spark, root)
        if not folder.holds_anything():
            raise FeedError(f"nothing has landed in {folder.uri}")
        hidden_folders, hidden_files = folder.hidden_entries()
        scan_paths = [folder.literal_pattern(name) for name in (".", *hidden_folders)]

        def scan_lines() -> DataFrame:
            lines_df = spark.read.text(
                scan_paths, lineSep="\n", recursiveFileLookup=True
            )
            block_start = col("_metadata.file_block_start").alias("block")
            return lines_df.select(
                *_file_columns(folder), block_start, col("value").alias("line")
            )

        binary_df = spark.read.format("binaryFile").load(
            scan_paths, recursiveFileLookup=True
        )
        scanned_df = _select_file_contents(binary_df, folder)
        listed_df = listed_uris(binary_df).select(
            folder.relative(col("uri")).alias("file_path")
        )
        listed_df = listed_df.union(
            create_literal_df(spark, list(zip(hidden_files)), "file_path string")
        )
        skipped_rows = listed_df.join(scanned_df, "file_path", "left_anti").collect()
        unscanned_df = _unscanned_files(
            spark, folder, {path for (path,) in skipped_rows}
        )
        return cls(scanned_df.unionByName(unscanned_df), scan_lines, whole_file_bytes)

    @classmethod
    def from_archive(cls, spark: SparkSession, path: str) -> LandingZone:
        """Load a Parquet archive with one row per file, which avoids listing many small files."""
        return cls.from_rows(spark.read.schema(ARCHIVE_SCHEMA).parquet(path))

    @classmethod
    def from_rows(cls, df: DataFrame) -> LandingZone:
        """Create a zone from a DataFrame with ``file_path``, ``landed_at`` and ``file_text``."""
        size_bytes = octet_length("file_text").cast("bigint").alias("size_bytes")
        return cls(df.select("file_path", "landed_at", size_bytes, "file_text"))

    @property
    def spark(self) -> SparkSession:
        return self.contents.sparkSession

    @property
    def files(self) -> DataFrame:
        """File metadata, without ``file_text``."""
        return self.contents.drop("file_text")

    def where(self, condition: Column) -> LandingZone:
        """Filter files by path, arrival time or size. Excluded files are never opened."""
        return self._narrowed(lambda df: df.where(condition))

    def among(self, paths_df: DataFrame) -> LandingZone:
        """Keep only the files whose ``file_path`` appears in ``paths_df``.

        A join cannot prune files from the scan, so an additional filter skips those that landed
        before the earliest matching file.
        """
        matched_zone = self._narrowed(
            lambda df: df.join(paths_df, "file_path", "left_semi")
        )
        min_landed_at = matched_zone.files.agg(
            F.min("landed_at").cast("string")
        ).first()[0]
        return matched_zone.where(
            col("landed_at") >= lit(min_landed_at).cast("timestamp_ntz")
        )

    def records(self, **per_file_columns: Column) -> DataFrame:
        """Return one row per CSV record with its ``fields`` array. See :mod:`.records`."""
        records_df = self._read(
            lambda texts_df: records.from_texts(texts_df, per_file_columns),
            lambda chunks_df, files_df: records.from_chunks(
                chunks_df, files_df, per_file_columns
            ),
        )
        return with_columns_computed_once(
            records_df, {"fields": split_fields(col("record"))}
        )

    def headers(self) -> DataFrame:
        """Return ``file_path`` and the ``header`` column names for every file that has a record."""
        headers_df = self._read(records.headers_of_texts, records.headers_of_chunks)
        return headers_df.where(col("header").isNotNull())

    def lines(self) -> DataFrame:
        """Return each ``line`` with its ``file_path`` and zero-based ``line_no``.

        Joining a file's lines in order reproduces the original file.
        """
        numbered_lines = posexplode(split_lines(col("file_text"))).alias(
            "line_no", "line"
        )
        return self._read(
            lambda texts_df: texts_df.select("file_path", numbered_lines),
            chunks.restore_original_lines,
        )

    def digests(self) -> DataFrame:
        """Return non-empty files with a ``digest`` that sums the hashes of their numbered lines."""
        hashed_df = with_columns_computed_once(
            self.lines(), {"hash": sha2(concat_ws(":", "line_no", "line"), 256)}
        )
        hash_parts = (conv(substring("hash", start, 16), 16, 10) for start in (1, 17))
        digest = struct(
            *(F.sum(part.cast("decimal(28,0)")) for part in hash_parts)
        ).alias("digest")
        return self.files.join(hashed_df.groupBy("file_path").agg(digest), "file_path")

    def _narrowed(self, apply_filter: Callable[[DataFrame], DataFrame]) -> LandingZone:
        scan_lines = self.scan_lines and (lambda: apply_filter(self.scan_lines()))
        return replace(
            self, contents=apply_filter(self.contents), scan_lines=scan_lines
        )

    def _read(
        self,
        parse_texts: Callable[[DataFrame], DataFrame],
        parse_chunks: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Parse each file from its full text or in chunks. Both paths produce the same rows."""
        lowercase_path = lower("file_path")
        is_compressed = reduce(
            or_,
            (lowercase_path.endswith(extension) for extension in COMPRESSED_EXTENSIONS),
        )
        should_chunk = (col("size_bytes") > self.whole_file_bytes) & ~is_compressed
        large_files_df = self.files.where(should_chunk)
        if self.scan_lines is None or large_files_df.isEmpty():
            return parse_texts(self.contents)
        chunks_df = chunks.chunk_lines(self.scan_lines().where(should_chunk))
        return parse_texts(self.contents.where(~should_chunk)).unionByName(
            parse_chunks(chunks_df, large_files_df)
        )


def stream_folder(
    spark: SparkSession, root: str, max_bytes_per_batch: int = 2**36
) -> DataFrame:
    """Stream the files under ``root``, one row per file, including late arrivals.

    The stream reads each file whole, so it fails on files over 2 GB. It also skips folders whose
    names start with ``_`` or ``.``. Batch loads have neither limitation.
    """
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": max_bytes_per_batch,
        "maxFileAge": "36500d",
    }
    binary_df = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .load(root, **options)
    )
    return _select_file_contents(binary_df, Folder(spark, root))


def _file_columns(folder: Folder) -> list[Column]:
    """Return path, time and size from ``_metadata`` so Spark can prune files while listing them."""
    return [
        folder.relative(col("_metadata.file_path")).alias("file_path"),
        utc_timestamp_to_ntz("_metadata.file_modification_time").alias("landed_at"),
        col("_metadata.file_size").alias("size_bytes"),
    ]


def _select_file_contents(binary_df: DataFrame, folder: Folder) -> DataFrame:
    return binary_df.select(
        *_file_columns(folder), col("content").cast("string").alias("file_text")
    )


def _unscanned_files(spark: SparkSession, folder: Folder, paths: set[str]) -> DataFrame:
    """Build rows for the empty and hidden files that Spark's scans skip.

    The text of a non-empty hidden file is unknown. If it belongs to a feed, reading it raises.
    """
    rows = [(path, *folder.time_and_size(path)) for path in paths]
    files_df = create_literal_df(
        spark, rows, "file_path string, landed_at timestamp_ntz, size_bytes bigint"
    )
    error_message = format_string(
        f"{LOAD_ERROR_PREFIX}%s: its name begins with _ or .", "file_path"
    )
    is_feed_file = reduce(or_, (feed.is_upload() for feed in FEEDS))
    file_text = when(col("size_bytes") == 0, "").when(
        is_feed_file, raise_error(error_message)
    )
    return files_df.withColumn("file_text", file_text)
