"""DuckDB common table expressions and SQL helpers shared by the reference queries."""


def parse_counter_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a 64-bit counter, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def parse_responses_sql(table: str) -> str:
    """Return SQL that adds ``items`` and ``next_token`` to ``table``, null for invalid responses."""
    return f"""
    SELECT *, CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN doc -> '$.items[*]' END AS items,
           doc ->> 'nextPageToken' AS next_token
    FROM (SELECT *, CASE WHEN http_status = 200 THEN try_cast(body AS JSON) END AS doc FROM {table})
    """


def counter_statistics_sql(table: str) -> str:
    """Return SQL for the summary statistics of each counter in ``table``."""
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS counter, count({name}) AS n, avg({name}) AS mean,
               stddev_samp({name}) AS stddev, min({name}) AS min_value, max({name}) AS max_value
        FROM {table}
        """ for name in ("views", "comments", "likes"))


def first_rows_sql(table: str) -> str:
    """Return SQL for each video's first message in ``table``, in the keyed table's schema."""
    return f"""
    SELECT video_id, title, views, comments, likes, observed_at::DATE AS updated_at
    FROM {table} WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY msg_offset) = 1
    """


def latest_rows_sql(table: str, condition: str = "true") -> str:
    """Return SQL for each video's latest poll in ``table`` that meets ``condition``."""
    return f"""
    SELECT video_id, title, views, comments, likes, observed_at::DATE AS updated_at, msg_offset
    FROM {table} WHERE video_id IS NOT NULL AND observed_at IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY observed_at DESC, msg_offset DESC) = 1
    """


DECODED_CTE = f"""
documents AS (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
    FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS parsed FROM topic_messages)
),
decoded AS (
    SELECT msg_offset, sent_at, msg_value, doc, doc IS NOT NULL AS is_object,
           doc ->> 'VIDEO_ID' AS video_id, doc ->> 'TITLE' AS title,
           {parse_counter_sql("doc ->> 'VIEWS'")} AS views,
           {parse_counter_sql("doc ->> 'COMMENTS'")} AS comments,
           {parse_counter_sql("doc ->> 'LIKES'")} AS likes,
           try_strptime(left(doc ->> 'DATE', 19), '%Y-%m-%d %H:%M:%S') AS observed_at
    FROM documents
)"""

PLAYLIST_ITEMS_CTE = f"""
playlist_responses AS ({parse_responses_sql("playlist_pages")}),
playlist_items AS (
    SELECT response_id, generate_subscripts(items, 1)::INT AS item_no, run_date, playlist_id,
           page_token, unnest(items) ->> '$.contentDetails.videoId' AS video_id,
           next_token AS next_page_token, fetched_at
    FROM playlist_responses
)"""

# Requires WITH RECURSIVE.
ENTRIES_CTE = f"""
{PLAYLIST_ITEMS_CTE},
latest_pages AS (
    SELECT * FROM playlist_responses WHERE items IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, playlist_id, page_token ORDER BY fetched_at DESC, response_id DESC
    ) = 1
),
visited AS (
    SELECT run_date, playlist_id, response_id, next_token, 1::BIGINT AS page_no,
           [response_id] AS seen
    FROM latest_pages WHERE page_token IS NULL
    UNION ALL
    SELECT p.run_date, p.playlist_id, p.response_id, p.next_token, v.page_no + 1,
           list_append(v.seen, p.response_id)
    FROM visited v JOIN latest_pages p
      ON p.run_date = v.run_date AND p.playlist_id = v.playlist_id AND p.page_token = v.next_token
    WHERE NOT list_contains(v.seen, p.response_id)
),
entries AS (
    SELECT v.run_date, v.playlist_id,
           row_number() OVER (PARTITION BY v.run_date, v.playlist_id ORDER BY page_no, item_no)
               AS entry_no,
           page_no, video_id
    FROM visited v JOIN playlist_items USING (response_id)
)"""

DETAILS_CTE = f"""
video_responses AS ({parse_responses_sql("video_pages")}),
video_items AS (
    SELECT run_date, item ->> 'id' AS video_id, item ->> '$.snippet.title' AS title,
           {parse_counter_sql("coalesce(item ->> '$.statistics.viewCount', '0')")} AS views,
           {parse_counter_sql("coalesce(item ->> '$.statistics.likeCount', '0')")} AS likes,
           {parse_counter_sql("coalesce(item ->> '$.statistics.commentCount', '0')")} AS comments,
           fetched_at AS input_time, response_id, item_no
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
        FROM video_responses
    )
    WHERE (item ->> 'id') IS NOT NULL
),
details AS (
    SELECT * EXCLUDE (response_id, item_no) FROM video_items
    QUALIFY row_number() OVER (
        PARTITION BY run_date, video_id ORDER BY input_time DESC, response_id DESC, item_no DESC
    ) = 1
)"""

POLLS_CTE = """
polls AS (
    SELECT DISTINCT *, observed_at::DATE AS poll_date FROM video_snapshots
    WHERE video_id IS NOT NULL AND observed_at IS NOT NULL
)"""
