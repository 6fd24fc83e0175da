"""Explicit schemas for every dataset the library reads. No job infers a schema."""

COUNTERS = ("views", "comments", "likes")
VIDEO_COLUMNS = ("video_id", "title", *COUNTERS)
STORED_COLUMNS = (*VIDEO_COLUMNS, "updated_at")
SNAPSHOT_COLUMNS = ("msg_offset", *VIDEO_COLUMNS, "observed_at")

_VIDEO = "video_id string, title string, views bigint, comments bigint, likes bigint"

# A row of the keyed table: a video's counters on the date it was first stored.
STORED_VIDEO = f"{_VIDEO}, updated_at date"

# One poll of one video, with the topic offset of its message.
SNAPSHOT = f"msg_offset bigint, {_VIDEO}, observed_at timestamp_ntz"

TOPIC_MESSAGE = (
    "msg_offset bigint, msg_key binary, msg_value binary, topic string, msg_partition int, "
    "sent_at timestamp_ntz, timestamp_type int"
)

WATCHED_PLAYLIST = "playlist_id string, watched_since date"

# One attempt to fetch one page. Status and body are null if no response was received.
ATTEMPT = "page_token string, fetched_at timestamp_ntz, http_status int, body string"
PLAYLIST_RESPONSE = f"response_id bigint, run_date date, playlist_id string, {ATTEMPT}"

# A batched request is identified by its first video ID; requested_ids lists all of them.
VIDEO_RESPONSE = (
    f"response_id bigint, run_date date, requested_id string, {ATTEMPT}, "
    "requested_ids array<string>"
)

EXPORT_LINE = (
    "file_path string, line_no bigint, written_at timestamp_ntz, line_text string"
)
