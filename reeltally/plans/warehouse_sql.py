"""DuckDB SQL equivalents of the export and warehouse plans."""

from reeltally.plans.shared_sql import (
    DECODED_CTE,
    DETAILS_CTE,
    ENTRIES_CTE,
    parse_counter_sql,
    first_rows_sql,
)

_FIELD_PATTERN = r'([^,"]*|"(?:[^"\\]|\\.)*")'
_LINE_PATTERN = "(?s)^" + ",".join([_FIELD_PATTERN] * 5) + "$"


def _valid_lines_sql(table: str) -> str:
    return rf"""
split AS (
    SELECT *, list_transform(
        [{", ".join(f"regexp_extract(line_text, '{_LINE_PATTERN}', {group})" for group in range(1, 6))}],
        lambda field: CASE WHEN field LIKE '"%'
            THEN regexp_replace(substr(field, 2, length(field) - 2), '\\(.)', '\1', 'gs')
            ELSE nullif(field, '') END
    ) AS fields
    FROM {table} WHERE regexp_full_match(line_text, '{_LINE_PATTERN}')
),
good_lines AS (
    SELECT fields[1] AS video_id, fields[2] AS title, {parse_counter_sql("fields[3]")} AS views,
           {parse_counter_sql("fields[4]")} AS comments, {parse_counter_sql("fields[5]")} AS likes,
           try_cast(regexp_extract('/' || file_path, '/updated_at=(\d{{4}}-\d\d-\d\d)/', 1) AS DATE)
               AS updated_at,
           written_at, file_path, line_no
    FROM split
    WHERE video_id IS NOT NULL AND (views IS NULL) = (fields[3] IS NULL)
      AND (comments IS NULL) = (fields[4] IS NULL) AND (likes IS NULL) = (fields[5] IS NULL)
)"""


_VALID_LINES_CTE = _valid_lines_sql("export_lines")

PUBLISH_TO_WAREHOUSE = f"""
WITH {_VALID_LINES_CTE} SELECT video_id, title, views, comments, likes, updated_at FROM good_lines
"""

WAREHOUSE_COMPACT = f"""
WITH {_VALID_LINES_CTE}
SELECT video_id, title, views, comments, likes, updated_at,
       count(*) OVER (PARTITION BY video_id) AS copies
FROM good_lines
QUALIFY row_number() OVER (
    PARTITION BY video_id ORDER BY written_at DESC, file_path DESC, line_no DESC
) = 1
"""

EXPORT_RECONCILE = f"""
WITH compared AS (
    SELECT coalesce(s.video_id, e.video_id) AS video_id,
           CASE WHEN e.video_id IS NULL THEN 'not_exported'
                WHEN s.video_id IS NULL THEN 'not_stored' ELSE 'different' END AS status,
           CASE WHEN s.video_id = e.video_id THEN concat_ws(',',
               CASE WHEN trim(s.title, ' ') IS DISTINCT FROM trim(e.title, ' ') THEN 'title' END,
               CASE WHEN s.views IS DISTINCT FROM e.views THEN 'views' END,
               CASE WHEN s.comments IS DISTINCT FROM e.comments THEN 'comments' END,
               CASE WHEN s.likes IS DISTINCT FROM e.likes THEN 'likes' END,
               CASE WHEN s.updated_at IS DISTINCT FROM e.updated_at THEN 'updated_at' END
           ) END AS differing
    FROM stored_videos s FULL JOIN ({WAREHOUSE_COMPACT}) e ON e.video_id = s.video_id
)
SELECT * FROM compared WHERE differing IS DISTINCT FROM ''
"""

EXPORT_RUN_AUDIT = f"""
WITH {_VALID_LINES_CTE},
dated AS (
    SELECT *, try_cast(regexp_extract(file_path, 'updated_at=([^/]*)/', 1) AS DATE) AS folder_date
    FROM export_lines
)
SELECT *, videos < max(videos) OVER (ORDER BY export_date) AS is_short
FROM (
    SELECT dated.written_at::DATE AS export_date, count(*) AS lines,
           count(*) - count(video_id) AS bad_lines, count(DISTINCT video_id) AS videos,
           max(folder_date) AS newest_date
    FROM dated LEFT JOIN good_lines USING (file_path, line_no) GROUP BY export_date
)
"""

RECOVER_SPLIT_RECORDS = rf"""
WITH rejoined AS (
    SELECT a.* REPLACE (a.line_text || chr(10) || b.line_text AS line_text)
    FROM export_lines a JOIN export_lines b
      ON b.file_path = a.file_path AND b.line_no = a.line_no + 1
    WHERE regexp_full_match(a.line_text, '(?s)({_FIELD_PATTERN},)*"(?:[^"\\]|\\.)*\\?')
),
{_valid_lines_sql("rejoined")}
SELECT file_path, line_no, video_id, title, views, comments, likes, updated_at FROM good_lines
"""

EXPORT_APPEND_RUNS = """
SELECT video_id, title, views, comments, likes, updated_at, count(*) AS copies
FROM stored_videos
JOIN (SELECT unnest([DATE '2024-03-01', DATE '2024-03-08', DATE '2024-03-15']) AS exported_on)
  ON updated_at IS NULL OR updated_at <= exported_on
GROUP BY ALL
"""

EXPORT_CHANGED_DATES = f"""
WITH {DECODED_CTE}
SELECT updated_at, count(*) AS videos, count(*) FILTER (is_new) AS new_videos,
       sum(views)::BIGINT AS views, bool_or(is_new) AS rewritten
FROM (
    SELECT *, false AS is_new FROM stored_videos
    UNION ALL
    SELECT *, true FROM ({first_rows_sql("decoded")}) ANTI JOIN stored_videos USING (video_id)
)
GROUP BY updated_at
"""

WAREHOUSE_DATE_RANGE = """
SELECT updated_at, count(*) AS videos, sum(s.views)::BIGINT AS views,
       sum(comments)::BIGINT AS comments, sum(likes)::BIGINT AS likes,
       first(video_id ORDER BY s.views DESC NULLS LAST, video_id) AS top_video_id,
       first(title ORDER BY s.views DESC NULLS LAST, video_id) AS top_title
FROM stored_videos s WHERE updated_at BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY updated_at
"""

DAILY_RUN_END_TO_END = f"""
WITH RECURSIVE {ENTRIES_CTE}, {DETAILS_CTE}
SELECT * FROM stored_videos
UNION ALL
SELECT video_id, title, views, comments, likes, input_time::DATE
FROM details SEMI JOIN entries USING (run_date, video_id) ANTI JOIN stored_videos USING (video_id)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY run_date) = 1
"""
