"""Tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally import schemas
from reeltally.sources.folders import repartition_single_file

TABLE_SCHEMAS = {
    "watched_playlists": schemas.WATCHED_PLAYLIST,
    "playlist_pages": schemas.PLAYLIST_RESPONSE,
    "video_pages": schemas.VIDEO_RESPONSE,
    "topic_messages": schemas.TOPIC_MESSAGE,
    "video_snapshots": schemas.SNAPSHOT,
    "stored_videos": schemas.STORED_VIDEO,
    "export_lines": schemas.EXPORT_LINE,
}

# Tables that are expensive to parse, mapped to the unique keys used to repartition them.
_RAW_TEXT_TABLES = {
    "playlist_pages": ["response_id"],
    "video_pages": ["response_id"],
    "topic_messages": ["msg_offset"],
    "export_lines": ["file_path", "line_no"],
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's declared columns, regardless of its partition layout."""
    path = get_table_path(data_dir, table_name)
    schema = TABLE_SCHEMAS[table_name]
    df = (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )
    if table_name in _RAW_TEXT_TABLES:
        return repartition_single_file(df, path, by=_RAW_TEXT_TABLES[table_name])
    return df
