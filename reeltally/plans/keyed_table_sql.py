"""Reference DuckDB SQL for the plans over the keyed table."""

from reeltally.plans.shared_sql import POLLS_CTE, first_rows_sql, latest_rows_sql

ALL_STORED_VIDEOS = (
    "SELECT video_id, title, views, comments, likes, updated_at FROM stored_videos"
)

FIRST_SEEN_VIDEOS = first_rows_sql("video_snapshots")

BACKFILL_MISSING_VIDEOS = f"""
SELECT * FROM ({FIRST_SEEN_VIDEOS}) ANTI JOIN stored_videos USING (video_id)
"""

PREVIEW_STORED_VIDEOS = f"{ALL_STORED_VIDEOS} ORDER BY video_id LIMIT 20"

REFRESH_LATEST_COUNTERS = f"""
WITH winners AS (
    SELECT n.* EXCLUDE (msg_offset),
           CASE WHEN s.video_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM ({latest_rows_sql("video_snapshots")}) n LEFT JOIN stored_videos s ON s.video_id = n.video_id
    WHERE s.updated_at IS NULL OR s.updated_at <= n.updated_at
)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept' FROM stored_videos ANTI JOIN winners USING (video_id)
"""

LEGACY_TEXT_REPAIR = """
WITH marked AS (SELECT *, video_id LIKE '"%"' AS was_legacy FROM stored_videos),
repaired AS (
    SELECT * REPLACE (
        CASE WHEN was_legacy THEN substr(video_id, 2, length(video_id) - 2)
             ELSE video_id END AS video_id,
        CASE WHEN NOT was_legacy OR title NOT LIKE '"%' THEN title
             WHEN title LIKE '%"' AND json_valid(title) THEN title ->> '$'
             WHEN json_valid(title || '"') THEN (title || '"') ->> '$'
             ELSE title END AS title
    )
    FROM marked
)
SELECT * FROM repaired
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY updated_at NULLS LAST, was_legacy) = 1
"""

NULL_COUNTER_REPAIR = f"""
WITH {POLLS_CTE},
donors AS (
    SELECT video_id, poll_date AS updated_at,
           first(views ORDER BY msg_offset) FILTER (views IS NOT NULL) AS views,
           first(comments ORDER BY msg_offset) FILTER (comments IS NOT NULL) AS comments,
           first(likes ORDER BY msg_offset) FILTER (likes IS NOT NULL) AS likes
    FROM polls GROUP BY video_id, poll_date
)
SELECT video_id, title, coalesce(s.views, d.views) AS views,
       coalesce(s.comments, d.comments) AS comments, coalesce(s.likes, d.likes) AS likes,
       updated_at,
       (s.views IS NULL AND d.views IS NOT NULL)::INT
           + (s.comments IS NULL AND d.comments IS NOT NULL)::INT
           + (s.likes IS NULL AND d.likes IS NOT NULL)::INT AS filled
FROM stored_videos s LEFT JOIN donors d USING (video_id, updated_at)
"""

FIRST_SEEN_AUDIT = f"""
WITH {POLLS_CTE},
videos AS (
    SELECT p.video_id, min(poll_date) AS first_polled, updated_at, count(*) AS all_polls,
           count(*) FILTER (poll_date < updated_at) AS early_polls,
           CASE WHEN s.video_id IS NULL THEN 'missing' WHEN updated_at IS NULL THEN 'undated'
                WHEN updated_at > min(poll_date) THEN 'late' END AS status
    FROM polls p LEFT JOIN stored_videos s ON s.video_id = p.video_id
    GROUP BY p.video_id, s.video_id, updated_at
)
SELECT video_id, status, first_polled, updated_at, (updated_at - first_polled)::INT AS days_late,
       CASE status WHEN 'late' THEN early_polls WHEN 'missing' THEN all_polls END AS lost_polls
FROM videos WHERE status IS NOT NULL
"""

_TOTALS = """
count(*) AS videos, sum(views)::BIGINT AS views, sum(comments)::BIGINT AS comments,
sum(likes)::BIGINT AS likes
"""

FIRST_SEEN_ROLLUP = f"""
WITH dated AS (SELECT * FROM stored_videos WHERE updated_at IS NOT NULL)
SELECT *, (sum(videos) OVER (PARTITION BY grain ORDER BY period_start))::BIGINT AS videos_so_far
FROM (
    SELECT 'day' AS grain, updated_at AS period_start, {_TOTALS} FROM dated GROUP BY 2
    UNION ALL
    SELECT 'month', date_trunc('month', updated_at)::DATE, {_TOTALS} FROM dated GROUP BY 2
    UNION ALL
    SELECT 'all', NULL, {_TOTALS} FROM stored_videos
)
"""

VIDEO_RANKING = """
SELECT video_id, views, rank() OVER leaders AS place, cume_dist() OVER leaders AS video_share,
       sum(views) OVER leaders / nullif(sum(views) OVER (), 0) AS view_share
FROM stored_videos WHERE views >= 0 WINDOW leaders AS (ORDER BY views DESC)
"""

ENGAGEMENT_BY_SIZE = """
SELECT rpad('1', length(views::VARCHAR)::INT, '0')::BIGINT AS band, count(*) AS videos,
       count(*) FILTER (likes > 0) AS liked_videos,
       sum(likes) FILTER (likes > 0) / sum(views) FILTER (likes > 0) AS like_rate,
       median(likes / views) FILTER (likes > 0) AS median_like_rate,
       sum(comments) FILTER (comments > 0) / sum(views) FILTER (comments > 0) AS comment_rate
FROM stored_videos WHERE views > 0 GROUP BY band
"""
