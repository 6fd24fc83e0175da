"""Three storage layouts that provide exactly-once semantics on plain Parquet.

Each assumes a single writer. Every write atomically commits a new subdirectory, so readers never
see partial writes and a failed write leaves existing data unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.operators.rows import last_per_key
from reeltally.sources.folders import (
    list_folder,
    make_folder,
    create_empty_df,
    pending_folder,
    read_folder,
    rename_folder,
    repartition_single_file,
    set_sequential_mtimes,
    write_partitioned_files,
    write_once,
)

# Hidden directory where a segment records the next position, so later appends need not scan it.
_NEXT = "_next"


@dataclass(frozen=True)
class SegmentLog:
    """An append-only log of named segments. Row positions are increasing but not consecutive.

    File modification times increase with position, so preserve them when copying a log. Each
    micro-batch reads about ``batch_bytes`` of files, by default 16 MiB per core.
    """

    spark: SparkSession
    path: str
    schema: str
    position: str
    batch_bytes: int | None = None

    def names(self) -> list[str]:
        """Return the segment names, oldest first."""
        return [_parse_segment_name(segment) for segment in self._segments()]

    def append(self, rows: DataFrame, name: str) -> None:
        """Append ``rows`` as a segment with increasing positions. Do nothing if ``name`` exists."""
        if name in self.names():
            return
        start = self.next_position() or 0
        indexed_df = rows.withColumn(
            self.position, F.monotonically_increasing_id() + start
        )
        with pending_folder(self.spark, self._next_segment(name)) as staging_dir:
            write_partitioned_files(
                indexed_df.select(*StructType.fromDDL(self.schema).names), staging_dir
            )
            make_folder(
                self.spark,
                f"{staging_dir}/{_NEXT}/{self._after_last(staging_dir) or start}",
            )
            self._stamp(staging_dir)

    def adopt(self, source_dir: str, name: str) -> None:
        """Move a directory into the log. Its rows must have positions in file name order."""
        self._stamp(source_dir)
        rename_folder(self.spark, source_dir, self._next_segment(name))

    def next_position(self) -> int | None:
        """Return the highest position in the log plus one, or None if the log is new."""
        for segment in reversed(self._segments()):
            if markers := list_folder(self.spark, f"{self.path}/{segment}/{_NEXT}"):
                return int(markers[0])
            if (position := self._after_last(f"{self.path}/{segment}")) is not None:
                return position
        return None

    def read(self, prefix: str = "") -> DataFrame:
        """Read the log, listing files only in segments whose names start with ``prefix``."""
        if not prefix or not self._is_segmented():
            rows = self._reader(self.spark.read).load(self.path)
            return repartition_single_file(rows, self.path, by=[self.position])
        matches = [
            segment
            for segment in self._segments()
            if _parse_segment_name(segment).startswith(prefix)
        ]
        if not matches:
            return create_empty_df(self.spark, self.schema)
        return self._reader(self.spark.read).load(
            [f"{self.path}/{segment}" for segment in matches]
        )

    def stream(self) -> DataFrame:
        """Read the log as an ordered stream of size-limited micro-batches.

        Externally written files have no guaranteed order, so they are read in a single batch.
        """
        make_folder(self.spark, self.path)
        # The default maxFileAge would skip segments much older than the latest one.
        reader = self._reader(self.spark.readStream).option("maxFileAge", "36500d")
        if self._is_segmented():
            max_bytes = (
                self.batch_bytes or 2**24 * self.spark.sparkContext.defaultParallelism
            )
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.load(self.path)

    def _after_last(self, path: str) -> int | None:
        return (
            read_folder(self.spark, path, self.schema)
            .agg(F.max(self.position) + 1)
            .first()[0]
        )

    def _reader(self, reader):
        return (
            reader.format("parquet")
            .schema(self.schema)
            .option("recursiveFileLookup", True)
        )

    def _segments(self) -> list[str]:
        return list_folder(self.spark, self.path)

    def _is_segmented(self) -> bool:
        return all(entry.startswith("segment=") for entry in self._segments())

    def _next_segment(self, name: str) -> str:
        return f"{self.path}/segment={len(self._segments()):010d}-{name}"

    def _stamp(self, path: str) -> None:
        segments = self._segments() if self._is_segmented() else []
        set_sequential_mtimes(
            self.spark, path, f"{self.path}/{segments[-1]}" if segments else None
        )


def _parse_segment_name(segment: str) -> str:
    return segment.partition("-")[2]


@dataclass(frozen=True)
class BatchTable:
    """An append-only table that commits each micro-batch exactly once."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. Do nothing if ``batch_id`` is already committed."""
        write_once(rows, f"{self.path}/batch_id={batch_id}", self.partition_by)

    def read(self) -> DataFrame:
        """Read all rows with their ``batch_id`` column, which supports partition pruning."""
        return read_folder(self.spark, self.path, f"{self.schema}, batch_id bigint")


@dataclass(frozen=True)
class VersionedTable:
    """A keyed merge-on-read table that supports overwrites and upserts.

    An upsert writes only the incoming rows. Reads deduplicate by key, keeping the row with the
    highest ``precedence`` and breaking ties by latest version. After ``max_changes`` upserts, the
    next one compacts the table to bound read cost. Earlier versions remain readable. Filters on
    keys that are also in ``partition_by`` benefit from partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    precedence: Sequence[str] = ()
    max_changes: int = 24
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._current())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        version_dirs = self._current(before)
        rows = self._scan(version_dirs)
        return (self._resolve(rows) if len(version_dirs) > 1 else rows).drop("version")

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``. Do nothing if ``version`` is already committed."""
        self._commit(rows, version, replace=True)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows`` (one per key). Do nothing if ``version`` is already committed."""
        self._commit(rows, version, replace=False)

    def _commit(self, rows: DataFrame, version: int | None, replace: bool) -> None:
        version_dirs = self._current()
        latest_version = _parse_version(version_dirs[-1]) if version_dirs else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        columns = StructType.fromDDL(self.schema).names
        rows = rows.select(*columns, F.lit(version).cast("bigint").alias("version"))
        kind = "full" if replace or not version_dirs else "changes"
        if kind == "changes" and len(version_dirs) > self.max_changes:
            rows = self._resolve(rows.unionByName(self._scan(version_dirs)))
            kind = "full"
        write_once(
            rows,
            f"{self.path}/{version:010d}-{kind}",
            self.partition_by,
            self.file_format,
        )

    def _current(self, before: int | None = None) -> list[str]:
        """Return the directory names of the latest full version and all subsequent changes."""
        version_dirs: list[str] = []
        for name in list_folder(self.spark, self.path):
            if before is None or _parse_version(name) < before:
                version_dirs = (
                    [name] if name.endswith("-full") else [*version_dirs, name]
                )
        return version_dirs

    def _scan(self, version_dirs: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not version_dirs:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.path}/{name}" for name in version_dirs]
        # Partition discovery supports only one root path per read.
        scan_paths = paths if self.partition_by else [paths]
        dfs = (
            self.spark.read.load(path, self.file_format, schema) for path in scan_paths
        )
        return reduce(DataFrame.unionByName, dfs)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.keys, [*self.precedence, "version"])


def _parse_version(version_dir: str) -> int:
    return int(version_dir.partition("-")[0])
