"""Reference DuckDB SQL for the batch plans over the topic."""

from reeltally.plans.shared_sql import DECODED_CTE

TOPIC_REPLAY = f"""
WITH {DECODED_CTE}
SELECT msg_offset, is_object, video_id, title, views, comments, likes, observed_at FROM decoded
"""

PUBLISH_SNAPSHOTS = """
SELECT video_id, title, views, comments, likes,
       replace(strftime(observed_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS date_text
FROM (SELECT DISTINCT * FROM video_snapshots) WHERE video_id IS NOT NULL
"""

REJECTED_MESSAGES = f"""
WITH {DECODED_CTE}
SELECT msg_offset, sent_at, msg_value, is_object,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN is_object THEN 'no_video_id'
            ELSE 'not_a_json_object' END AS reason
FROM decoded WHERE video_id IS NULL
"""

HISTORY_MERGE = f"""
WITH {DECODED_CTE}
SELECT DISTINCT * FROM video_snapshots
UNION ALL
SELECT msg_offset, video_id, title, views, comments, likes, observed_at
FROM decoded ANTI JOIN video_snapshots USING (msg_offset)
"""

MESSAGE_QUALITY_DAILY = f"""
WITH {DECODED_CTE}
SELECT sent_at::DATE AS sent_date, count(*) AS messages,
       count(*) FILTER (NOT is_object) AS unreadable,
       count(*) FILTER (is_object AND video_id IS NULL) AS no_id,
       count(*) FILTER (is_object AND (views >= 0 AND comments >= 0 AND likes >= 0) IS NOT TRUE)
           AS bad_counter,
       count(*) FILTER (is_object AND observed_at IS NULL) AS bad_time,
       count(*) FILTER (greatest(views, comments, likes) > 2147483647) AS over_32_bits,
       count(*) FILTER (msg_value IS NOT NULL AND copy_no > 1) AS resent
FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_value ORDER BY msg_offset) AS copy_no FROM decoded
)
GROUP BY sent_date
"""

MESSAGE_FIELD_CENSUS = f"""
WITH {DECODED_CTE},
typed AS (
    SELECT msg_offset, unnest(json_keys(doc)) AS field_name,
           lower(unnest(json_type(doc, '$.*'))) AS sql_type
    FROM decoded
),
fields AS (
    SELECT *, CASE WHEN sql_type IN ('bigint', 'ubigint', 'double') THEN 'number'
                   WHEN sql_type = 'varchar' THEN 'string' ELSE sql_type END AS json_type
    FROM typed
)
SELECT field_name, json_type, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       (field_name IN ('VIDEO_ID', 'TITLE', 'DATE') AND json_type = 'string')
           OR (field_name IN ('VIEWS', 'COMMENTS', 'LIKES') AND json_type = 'number') AS expected
FROM fields GROUP BY field_name, json_type
"""
