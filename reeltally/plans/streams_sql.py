"""Reference DuckDB SQL for the final results of the streaming plans, over the full input."""

from reeltally.plans.shared_sql import (
    DECODED_CTE,
    DETAILS_CTE,
    PLAYLIST_ITEMS_CTE,
    counter_statistics_sql,
    first_rows_sql,
    latest_rows_sql,
)

_SNAPSHOT_COLUMNS = "msg_offset, video_id, title, views, comments, likes, observed_at"
_TIMED = "timed AS (SELECT * FROM decoded WHERE video_id IS NOT NULL AND observed_at IS NOT NULL)"

STREAM_INGEST_FIRST_SEEN = f"""
WITH {DECODED_CTE}
SELECT * FROM stored_videos
UNION ALL
SELECT * FROM ({first_rows_sql("decoded")}) ANTI JOIN stored_videos USING (video_id)
"""

STREAM_QUARANTINE_UNSTORABLE = f"""
WITH {DECODED_CTE},
judged AS (
    SELECT *, CASE
        WHEN video_id IS NULL THEN 'no_id'
        WHEN contains(concat(video_id, title), chr(0)) THEN 'bad_text'
        WHEN least(views, comments, likes) < -2147483648
          OR greatest(views, comments, likes) > 2147483647 THEN 'out_of_range'
    END AS outcome
    FROM decoded
),
fitting AS (SELECT * FROM judged WHERE outcome IS NULL)
SELECT outcome, msg_offset, video_id, title, views, comments, likes, observed_at::DATE AS updated_at
FROM judged WHERE outcome IS NOT NULL
UNION ALL
SELECT 'stored', NULL, * FROM ({first_rows_sql("fitting")})
"""

STREAM_LIVE_TAIL = f"""
WITH {DECODED_CTE} SELECT {_SNAPSHOT_COLUMNS} FROM decoded
WHERE 2 * msg_offset > (SELECT min(msg_offset) + max(msg_offset) FROM topic_messages)
"""

STREAM_ARCHIVE_RESTART = f"""
WITH {DECODED_CTE} SELECT {_SNAPSHOT_COLUMNS}, observed_at::DATE AS poll_date FROM decoded
"""

STREAM_LATEST_UPSERT = f"""
WITH {DECODED_CTE},
winners AS (
    SELECT n.* FROM ({latest_rows_sql("decoded")}) n
    ANTI JOIN stored_videos s ON s.video_id = n.video_id AND s.updated_at > n.updated_at
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM stored_videos ANTI JOIN winners USING (video_id)
"""

STREAM_ENRICH_FIRST_SEEN = f"""
WITH {DECODED_CTE}
SELECT msg_offset, m.video_id, observed_at, m.views, s.video_id IS NOT NULL AS is_stored,
       updated_at AS first_seen, m.views - s.views AS views_gained,
       m.comments - s.comments AS comments_gained, m.likes - s.likes AS likes_gained
FROM decoded m LEFT JOIN stored_videos s ON s.video_id = m.video_id WHERE m.video_id IS NOT NULL
"""

STREAM_FAN_OUT = f"""
WITH {DECODED_CTE}
SELECT unnest(['table', 'writer']) AS sink, *
FROM (
    SELECT observed_at::DATE AS poll_date, count(*) AS messages,
           count(DISTINCT video_id) AS videos, sum(views)::BIGINT AS views
    FROM decoded GROUP BY poll_date
)
"""

STREAM_DROP_RESENDS = f"""
WITH {DECODED_CTE}
SELECT {_SNAPSHOT_COLUMNS} FROM decoded WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY msg_offset) = 1
"""

STREAM_LATE_MESSAGES = f"""
WITH {DECODED_CTE}
SELECT *, date_diff('second', observed_at, frontier) AS seconds_behind
FROM (
    SELECT msg_offset, video_id, observed_at,
           max(observed_at) OVER (
               ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS frontier
    FROM decoded
)
WHERE seconds_behind > 3600
"""

STREAM_COUNTER_CHANGES = f"""
WITH {DECODED_CTE}, {_TIMED},
fresh AS (
    SELECT * FROM timed WHERE views IS NOT NULL AND comments IS NOT NULL AND likes IS NOT NULL
    QUALIFY (observed_at > max(observed_at) OVER (
        PARTITION BY video_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
SELECT msg_offset, video_id, observed_at, lag(observed_at) OVER arrivals AS previous_at,
       views - lag(views) OVER arrivals AS views_change,
       comments - lag(comments) OVER arrivals AS comments_change,
       likes - lag(likes) OVER arrivals AS likes_change
FROM fresh WINDOW arrivals AS (PARTITION BY video_id ORDER BY msg_offset)
QUALIFY views_change <> 0 OR comments_change <> 0 OR likes_change <> 0
"""

STREAM_HOURLY_ACTIVITY = f"""
WITH {DECODED_CTE}, {_TIMED}
SELECT date_trunc('hour', observed_at) AS hour_start, count(*) AS messages,
       count(DISTINCT video_id) AS videos,
       count(*) FILTER (sent_at > observed_at + INTERVAL 600 SECOND) AS late_messages
FROM timed GROUP BY hour_start
"""

STREAM_RUNNING_SUMMARY = f"WITH {DECODED_CTE} {counter_statistics_sql('decoded')}"

STREAM_POLL_BURSTS = f"""
WITH {DECODED_CTE}, {_TIMED},
gaps AS (
    SELECT video_id, observed_at,
           observed_at - lag(observed_at) OVER (PARTITION BY video_id ORDER BY observed_at) AS gap
    FROM timed
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 600 SECOND)
                  OVER (PARTITION BY video_id ORDER BY observed_at) AS burst_no
    FROM gaps
)
SELECT video_id, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS messages
FROM numbered GROUP BY video_id, burst_no HAVING count(*) >= 2
"""

STREAM_TRENDING_WINDOWS = f"""
WITH {DECODED_CTE}, {_TIMED},
windowed AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, observed_at) - to_hours(unnest([0, 12, 24, 36]))
                  AS window_start
    FROM timed WHERE views IS NOT NULL
),
gains AS (
    SELECT window_start, video_id,
           last(views ORDER BY observed_at, msg_offset)
               - first(views ORDER BY observed_at, msg_offset) AS views_gained
    FROM windowed GROUP BY window_start, video_id
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY views_gained DESC, video_id))::INT
           AS place,
       video_id, views_gained
FROM gains WHERE views_gained > 0 QUALIFY place <= 10
"""

STREAM_RESPONSES_TO_TOPIC = f"""
WITH {DETAILS_CTE}
SELECT video_id, title, views, comments, likes, input_time AS observed_at FROM video_items
"""

STREAM_ENTRY_LOOKUP = f"""
WITH {PLAYLIST_ITEMS_CTE}, {DETAILS_CTE}
SELECT e.response_id, e.item_no, playlist_id, e.video_id, v.response_id AS lookup_id,
       input_time AS looked_up_at, views
FROM playlist_items e JOIN video_items v
  ON v.run_date = e.run_date AND v.video_id = e.video_id
 AND input_time BETWEEN fetched_at AND fetched_at + INTERVAL 900 SECOND
QUALIFY row_number() OVER (
    PARTITION BY e.response_id, e.item_no ORDER BY input_time, v.response_id, v.item_no
) = 1
"""
