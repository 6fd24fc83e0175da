"""Date-partitioned files: one ``updated_at=<date>`` directory per date, plus one for null dates."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.schemas import STORED_VIDEO
from reeltally.sources.folders import full_path, make_folder, write_partitioned_files

WriteMode = Literal["overwrite", "append"]

# The CSV dialect: quotes are doubled, null is an empty field and the empty string is "".
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}

# The writer quotes a first field that starts with the comment character. Setting it to the byte
# order mark (BOM) prevents an ID's leading BOM from being stripped at the start of a file.
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "comment": "\N{BYTE ORDER MARK}",
}

# The reader converts any field equal to nullValue to null, even if quoted. With nullValue set to
# None, "" stays an empty string while an empty field is still null.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "nullValue": None,
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class DatePartitionedFolder:
    """A dataset partitioned by ``date_column``, stored as headerless CSV by default."""

    spark: SparkSession
    path: str
    file_format: str = "csv"
    schema: str = STORED_VIDEO
    date_column: str = "updated_at"

    def full_path(self) -> str:
        """Return the fully qualified path of the directory."""
        return full_path(self.spark, self.path)

    def read_options(self) -> dict[str, str | None]:
        """Return the reader options required for a lossless round trip."""
        return dict(_CSV_READ_OPTIONS) if self.file_format == "csv" else {}

    def write(self, df: DataFrame, mode: WriteMode = "overwrite") -> None:
        """Overwrite or append to the date partitions in ``df``, leaving the others unchanged."""
        make_folder(self.spark, self.path)
        output_df = df.select(*StructType.fromDDL(self.schema).names)
        options = _CSV_WRITE_OPTIONS if self.file_format == "csv" else {}
        write_partitioned_files(
            output_df, self.path, [self.date_column], mode, self.file_format, **options
        )

    def read(self) -> DataFrame:
        """Read all files, deriving the date column from the partition paths."""
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.options(**self.read_options()).load(self.path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as rows of ``schemas.EXPORT_LINE``, without parsing them.

    Large files are read in splits. Lines are numbered within each split, then offset by the line
    count of the preceding splits to get their line numbers within the file.
    """
    split_keys = ["file_path", "split_start"]
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("written_at"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    line_offset = F.sum("count").over(file_window) - F.col("count")
    splits = (
        lines.groupBy(*split_keys)
        .count()
        .select(*split_keys, line_offset.alias("lines_before"))
    )
    split_line_no = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("read_order")
    )
    line_no = (F.col("lines_before") + split_line_no).alias("line_no")
    return lines.join(splits, split_keys).select(
        "file_path", line_no, "written_at", "line_text"
    )
