"""Data quality audits and reconciliation of historical exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.export_lines import newest_exported, parse_export_lines
from reeltally.schemas import COUNTERS


def audit_export_runs(export_lines: DataFrame) -> DataFrame:
    """Summarize each day's export and flag those with fewer videos than an earlier export.

    The keyed table only grows, so a lower count most likely indicates a partial export.
    """
    is_valid = F.col("reason").isNull()
    running_max_videos = F.max("videos").over(Window.orderBy("export_date"))
    return (
        parse_export_lines(export_lines)
        .groupBy(F.col("written_at").cast("date").alias("export_date"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~is_valid).alias("bad_lines"),
            F.count_distinct(F.when(is_valid, F.col("video_id"))).alias("videos"),
            F.max("updated_at").alias("newest_date"),
        )
        .withColumn("is_short", F.col("videos") < running_max_videos)
    )


def reconcile(stored_videos: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Return the mismatches between the keyed table and each video's latest exported record.

    Titles are trimmed before comparison because older exports dropped leading and trailing spaces.
    """
    compare_cols = ("title", *COUNTERS, "updated_at")

    def pack_for_comparison(df: DataFrame, alias: str) -> DataFrame:
        trimmed = df.withColumn("title", F.trim("title"))
        return trimmed.select("video_id", F.struct(*compare_cols).alias(alias))

    stored = F.col("stored")
    exported = F.col("exported")
    status = (
        F.when(exported.isNull(), "not_exported")
        .when(stored.isNull(), "not_stored")
        .when(stored != exported, "different")
    )
    mismatched_names = (
        F.when(~stored[name].eqNullSafe(exported[name]), name) for name in compare_cols
    )
    differing = F.when(stored != exported, F.concat_ws(",", *mismatched_names))
    return (
        pack_for_comparison(stored_videos, "stored")
        .join(
            pack_for_comparison(
                newest_exported(parse_export_lines(export_lines)), "exported"
            ),
            "video_id",
            "full",
        )
        .select("video_id", status.alias("status"), differing.alias("differing"))
        .dropna(subset=["status"])
    )
