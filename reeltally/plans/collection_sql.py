"""DuckDB reference queries for the plans over API responses."""

from reeltally.plans.shared_sql import DETAILS_CTE, ENTRIES_CTE, PLAYLIST_ITEMS_CTE

COLLECT_AND_PUBLISH = f"""
WITH RECURSIVE {ENTRIES_CTE}, {DETAILS_CTE}
SELECT video_id, title, views, comments, likes, input_time AS observed_at
FROM entries JOIN details USING (run_date, video_id)
"""

PLAYLIST_SCAN = f"WITH RECURSIVE {ENTRIES_CTE} SELECT * FROM entries"

FLATTEN_PLAYLIST_PAGES = (
    f"WITH {PLAYLIST_ITEMS_CTE} SELECT * EXCLUDE (fetched_at) FROM playlist_items"
)

VIDEO_DETAILS = f"WITH {DETAILS_CTE} SELECT * FROM details"

PLAYLIST_VIDEO_LOOKUP = f"""
WITH RECURSIVE {ENTRIES_CTE}, {DETAILS_CTE}
SELECT run_date, playlist_id, entry_no, video_id, title, views, likes, comments, input_time
FROM entries JOIN details USING (run_date, video_id)
"""

UNAVAILABLE_VIDEOS = f"""
WITH RECURSIVE {ENTRIES_CTE}, {DETAILS_CTE},
asked AS (
    SELECT run_date, requested_id AS video_id, bool_or(items IS NOT NULL) AS answered
    FROM video_responses GROUP BY ALL
)
SELECT run_date, video_id, count(*) AS entries, count(DISTINCT playlist_id) AS playlists,
       CASE WHEN answered THEN 'not_returned' WHEN NOT answered THEN 'failed'
            ELSE 'not_requested' END AS cause
FROM entries ANTI JOIN details USING (run_date, video_id) LEFT JOIN asked USING (run_date, video_id)
WHERE video_id IS NOT NULL
GROUP BY run_date, video_id, answered
"""

PLAYLIST_SCAN_AUDIT = f"""
WITH RECURSIVE {ENTRIES_CTE},
due AS (
    SELECT DISTINCT run_date, playlist_id
    FROM watched_playlists JOIN (SELECT DISTINCT run_date FROM playlist_pages)
      ON watched_since IS NULL OR watched_since <= run_date
),
asked AS (SELECT DISTINCT run_date, playlist_id, true AS was_asked FROM playlist_pages),
landed AS (SELECT run_date, playlist_id, list(page_token) AS tokens FROM latest_pages GROUP BY ALL),
ends AS (
    SELECT run_date, playlist_id, page_no, next_token FROM visited
    QUALIFY page_no = max(page_no) OVER (PARTITION BY run_date, playlist_id)
),
counted AS (SELECT run_date, playlist_id, count(*) AS entry_count FROM entries GROUP BY ALL)
SELECT run_date, playlist_id,
       CASE WHEN was_asked IS NULL THEN 'not_run'
            WHEN page_no IS NOT NULL AND next_token IS NULL THEN 'complete'
            WHEN list_contains(tokens, next_token) THEN 'loop' ELSE 'broken' END AS status,
       coalesce(page_no, 0) AS pages, coalesce(entry_count, 0) AS entries,
       coalesce(len(tokens), 0) - coalesce(page_no, 0) AS unreached_pages
FROM due
LEFT JOIN asked USING (run_date, playlist_id) LEFT JOIN landed USING (run_date, playlist_id)
LEFT JOIN ends USING (run_date, playlist_id) LEFT JOIN counted USING (run_date, playlist_id)
"""

API_RESPONSE_HEALTH = f"""
WITH {PLAYLIST_ITEMS_CTE}, {DETAILS_CTE},
calls AS (
    SELECT 'playlist' AS endpoint, run_date, [playlist_id, page_token] AS request, http_status,
           items IS NOT NULL AS ok
    FROM playlist_responses
    UNION ALL
    SELECT 'video', run_date, [requested_id, page_token], http_status, items IS NOT NULL
    FROM video_responses
)
SELECT endpoint, run_date, count(*) AS responses,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (ok) AS usable,
       count(*) FILTER (http_status = 200 AND NOT ok) AS bad_bodies,
       count(DISTINCT request) AS requests,
       count(DISTINCT request) FILTER (NOT ever_ok) AS failed_requests,
       count(DISTINCT request) FILTER (ever_ok AND NOT ok) AS shaky_requests
FROM (SELECT *, bool_or(ok) OVER (PARTITION BY endpoint, run_date, request) AS ever_ok FROM calls)
GROUP BY endpoint, run_date
"""

LOOKUP_QUOTA_SAVINGS = """
SELECT *, (videos + 49) // 50 AS calls_needed, 1 - calls_needed / calls AS share_saved
FROM (
    SELECT run_date, count(*) AS calls, count(DISTINCT requested_id) AS videos,
           max(video_calls) AS most_calls_for_one_video
    FROM (
        SELECT *, count(*) OVER (PARTITION BY run_date, requested_id) AS video_calls
        FROM video_pages
    )
    GROUP BY run_date
)
"""

PLAYLIST_CHANGES = f"""
WITH RECURSIVE {ENTRIES_CTE},
sets AS (
    SELECT playlist_id, run_date, list_distinct(list(video_id)) AS ids
    FROM visited LEFT JOIN entries USING (run_date, playlist_id)
    WHERE next_token IS NULL GROUP BY playlist_id, run_date
),
compared AS (
    SELECT *, lag(run_date) OVER runs AS previous_run_date, lag(ids) OVER runs AS old_ids
    FROM sets WINDOW runs AS (PARTITION BY playlist_id ORDER BY run_date)
)
SELECT playlist_id, run_date, video_id, previous_run_date,
       CASE WHEN list_contains(ids, video_id) THEN 'added' ELSE 'removed' END AS change_kind
FROM (SELECT *, unnest(ids || old_ids) AS video_id FROM compared)
WHERE list_contains(ids, video_id) <> list_contains(old_ids, video_id)
"""

PLAYLIST_TOTALS = f"""
WITH RECURSIVE {ENTRIES_CTE}, {DETAILS_CTE}
SELECT run_date, playlist_id, count(*) AS videos, sum(d.views)::BIGINT AS views,
       sum(likes)::BIGINT AS likes, sum(comments)::BIGINT AS comments,
       first(video_id ORDER BY d.views DESC NULLS LAST, video_id) AS top_video_id,
       max(d.views) / nullif(sum(d.views), 0) AS top_share
FROM (SELECT DISTINCT run_date, playlist_id, video_id FROM entries)
JOIN details d USING (run_date, video_id)
GROUP BY run_date, playlist_id
"""

_PAIRS_CTE = f"""
{PLAYLIST_ITEMS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size
    FROM (SELECT DISTINCT playlist_id, video_id FROM playlist_items WHERE video_id IS NOT NULL)
),
pairs AS (
    SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared,
           a.size AS videos_a, b.size AS videos_b
    FROM members a JOIN members b ON a.video_id = b.video_id AND a.playlist_id <> b.playlist_id
    GROUP BY ALL HAVING count(*) >= 3
)"""

PLAYLIST_OVERLAP = f"""
WITH {_PAIRS_CTE}
SELECT *, shared / (videos_a + videos_b - shared) AS similarity
FROM pairs WHERE playlist_a < playlist_b
"""

PLAYLIST_GROUPS = f"""
WITH RECURSIVE {_PAIRS_CTE},
reach AS (
    SELECT DISTINCT playlist_id, playlist_id AS reached FROM playlist_pages
    UNION
    SELECT playlist_id, playlist_b FROM reach JOIN pairs ON playlist_a = reached
),
grouped AS (SELECT playlist_id, min(reached) AS group_id FROM reach GROUP BY playlist_id),
sizes AS (
    SELECT group_id, count(DISTINCT playlist_id) AS playlists, count(DISTINCT video_id) AS videos
    FROM grouped LEFT JOIN members USING (playlist_id) GROUP BY group_id
)
SELECT playlist_id, group_id, playlists, videos FROM grouped JOIN sizes USING (group_id)
"""
