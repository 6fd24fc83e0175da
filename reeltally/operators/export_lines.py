"""Parse legacy text exports into typed columns, one line at a time.

A valid line is ``video_id,title,views,comments,likes``. Fields are either unquoted or double-quoted
with backslash escapes. Spark's CSV reader would repair or misread malformed lines, so the format
is validated with a regex and malformed lines are tagged with a rejection reason instead.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.counters import parse_counter
from reeltally.functions.times import DATE_PATTERN
from reeltally.operators.rows import last_per_key, with_computed_once
from reeltally.schemas import COUNTERS, STORED_COLUMNS, VIDEO_COLUMNS
from reeltally.scratch import materialize

LINE_KEY = ["file_path", "line_no"]

_FIELD_AND_COMMA_PATTERN = r'(?s:("(?:[^"\\]|\\.)*+"|[^,"]*+),)'
_PARTITION_DATE_PATTERN = rf"(?:\A|/)updated_at=({DATE_PATTERN})/"


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A{_FIELD_AND_COMMA_PATTERN}++\z"),
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_AND_COMMA_PATTERN), 1),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.regexp_replace(unquoted, r"(?s)\\(.)", "$1")
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``STORED_COLUMNS`` and a rejection ``reason``, null for valid lines."""
    fields = F.col("fields")
    values = F.transform(_split_fields(F.col("line_text")), _unquote_field)
    raw_cols = {name: F.get(fields, index) for index, name in enumerate(VIDEO_COLUMNS)}
    counters = {name: parse_counter(F.col(name)) for name in COUNTERS}
    has_invalid_counter = reduce(
        or_, (F.col(name).isNotNull() & counters[name].isNull() for name in COUNTERS)
    )
    reason = (
        F.when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != len(VIDEO_COLUMNS), "wrong_field_count")
        .when(F.col("video_id").isNull(), "no_video_id")
        .when(has_invalid_counter, "bad_counter")
    )
    updated_at = F.regexp_extract("file_path", _PARTITION_DATE_PATTERN, 1).try_cast(
        "date"
    )
    return (
        with_computed_once(lines, "fields", values)
        .withColumns(raw_cols)
        .withColumn("reason", reason)
        .withColumns({**counters, "updated_at": updated_at})
        .drop("fields")
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed.filter(F.col("reason").isNull())


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return malformed lines with their file path, line number and rejection ``reason``."""
    return parsed.dropna(subset=["reason"]).select(
        *LINE_KEY, "written_at", "line_text", "reason"
    )


def rejoin_split_records(parsed: DataFrame) -> DataFrame:
    """Recover records split across two malformed lines by a newline in the title.

    Both fragments have an unmatched quote. They are merged if they form a valid record, which
    keeps the line number of the first.
    """
    fragments = materialize(
        get_malformed_lines(parsed)
        .filter(F.col("reason") == "bad_quoting")
        .drop("reason")
    )
    continuations = fragments.select(
        "file_path",
        (F.col("line_no") - 1).alias("line_no"),
        F.col("line_text").alias("rest"),
    )
    merged_text = F.concat_ws("\n", "line_text", "rest")
    rejoined = fragments.join(continuations, LINE_KEY).withColumn(
        "line_text", merged_text
    )
    return good_lines(parse_export_lines(rejoined)).select(*LINE_KEY, *STORED_COLUMNS)


def newest_exported(parsed: DataFrame) -> DataFrame:
    """Return the latest exported record per video, with its count of valid lines as ``copies``."""
    order_by = ["written_at", *LINE_KEY]
    valid_df = good_lines(parsed).select(*STORED_COLUMNS, *order_by)
    return last_per_key(valid_df, ["video_id"], order_by, copies=F.count("*")).drop(
        *order_by
    )
