"""Reference DuckDB SQL for the plans over the poll archive."""

from reeltally.plans.shared_sql import (
    POLLS_CTE,
    counter_statistics_sql,
    latest_rows_sql,
)

_CLOSES_CTE = f"""
{POLLS_CTE},
closes AS (
    SELECT video_id, poll_date, title, views, comments, likes, observed_at,
           count(*) OVER (PARTITION BY video_id, poll_date) AS polls
    FROM polls WHERE views IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id, poll_date ORDER BY observed_at DESC, msg_offset DESC
    ) = 1
)"""

_OVERNIGHT_CTE = """
overnight AS (
    SELECT c.video_id, c.poll_date, c.title, c.views - b.views AS views_gained
    FROM closes c JOIN closes b ON b.video_id = c.video_id AND b.poll_date = c.poll_date - 1
)"""

_VERSIONS_CTE = """
marked AS (
    SELECT *, title IS DISTINCT FROM
              lag(title) OVER (PARTITION BY video_id ORDER BY observed_at, msg_offset) AS is_new
    FROM polls WHERE title IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_new)
                  OVER (PARTITION BY video_id ORDER BY observed_at, msg_offset) AS version_no
    FROM marked
),
versions AS (
    SELECT video_id, version_no, title, min(observed_at) AS valid_from,
           lead(min(observed_at)) OVER (PARTITION BY video_id ORDER BY version_no) AS valid_to,
           count(*) AS polls
    FROM numbered GROUP BY video_id, version_no, title
)"""

COUNTER_SUMMARY = counter_statistics_sql("video_snapshots")

VIDEO_DAILY_CLOSE = f"WITH {_CLOSES_CTE} SELECT * FROM closes"

VIDEO_DAILY_GAINS = f"""
WITH {_CLOSES_CTE}
SELECT *, views_gained / days AS views_per_day
FROM (
    SELECT video_id, poll_date, (poll_date - lag(poll_date) OVER by_day)::INT AS days,
           views - lag(views) OVER by_day AS views_gained,
           comments - lag(comments) OVER by_day AS comments_gained,
           likes - lag(likes) OVER by_day AS likes_gained
    FROM closes WINDOW by_day AS (PARTITION BY video_id ORDER BY poll_date)
)
WHERE days IS NOT NULL
"""

DAILY_SERIES_FILLED = f"""
WITH {_CLOSES_CTE},
calendar AS (
    SELECT video_id,
           unnest(generate_series(min(poll_date), max(poll_date), INTERVAL 1 DAY))::DATE AS day
    FROM closes GROUP BY video_id
)
SELECT c.video_id, day AS poll_date,
       b.views + (a.views - b.views) * (day - b.poll_date) / greatest(a.poll_date - b.poll_date, 1)
           AS views,
       day <> b.poll_date AS is_filled
FROM calendar c ASOF JOIN closes b ON b.video_id = c.video_id AND day >= b.poll_date
ASOF JOIN closes a ON a.video_id = c.video_id AND day <= a.poll_date
"""

ROLLING_WEEK_GAINS = f"""
WITH {_CLOSES_CTE}
SELECT c.video_id, c.poll_date, b.poll_date AS base_date, c.views - b.views AS views_gained,
       (c.views - b.views) / (c.poll_date - b.poll_date) AS views_per_day
FROM closes c ASOF JOIN closes b ON b.video_id = c.video_id AND c.poll_date - 7 >= b.poll_date
"""

POLL_GAPS = f"""
WITH {POLLS_CTE}
SELECT video_id, poll_date + 1 AS gap_start,
       coalesce(next_polled - 1, (SELECT max(poll_date) FROM polls)) AS gap_end,
       (coalesce(next_polled - 1, (SELECT max(poll_date) FROM polls)) - poll_date)::INT AS days,
       next_polled IS NULL AS is_open
FROM (
    SELECT *, lead(poll_date) OVER (PARTITION BY video_id ORDER BY poll_date) AS next_polled
    FROM (SELECT DISTINCT video_id, poll_date FROM polls)
)
WHERE poll_date < coalesce(next_polled - 1, (SELECT max(poll_date) FROM polls))
"""

TRENDING_VIDEOS_DAILY = f"""
WITH {_CLOSES_CTE}, {_OVERNIGHT_CTE},
chart AS (
    SELECT *, (row_number() OVER (PARTITION BY poll_date ORDER BY views_gained DESC, video_id))::INT
                  AS place
    FROM overnight WHERE views_gained > 0 QUALIFY place <= 10
)
SELECT c.poll_date, c.place, c.video_id, c.title, c.views_gained, b.place AS previous_place
FROM chart c LEFT JOIN chart b ON b.video_id = c.video_id AND b.poll_date = c.poll_date - 1
"""

VIEW_SPIKES = f"""
WITH {_CLOSES_CTE}, {_OVERNIGHT_CTE}
SELECT g.video_id, g.poll_date, g.views_gained, median(b.views_gained) AS usual_gain,
       count(*)::INT AS base_days
FROM overnight g JOIN overnight b
  ON b.video_id = g.video_id AND b.poll_date BETWEEN g.poll_date - 14 AND g.poll_date - 1
GROUP BY g.video_id, g.poll_date, g.views_gained
HAVING base_days >= 7 AND g.views_gained >= 100 AND g.views_gained > 5 * usual_gain
"""

VIEW_TREND_FIT = f"""
WITH {_CLOSES_CTE},
points AS (
    SELECT video_id, (poll_date - DATE '2024-01-01')::HUGEINT AS x, views::HUGEINT AS y FROM closes
),
moments AS (
    SELECT video_id, count(*) AS n, count(*) * sum(x * y) - sum(x) * sum(y) AS xy,
           count(*) * sum(x * x) - sum(x) * sum(x) AS xx,
           count(*) * sum(y * y) - sum(y) * sum(y) AS yy
    FROM points GROUP BY video_id
)
SELECT video_id, n AS closes, xy / xx AS views_per_day,
       (xy / xx) * (xy / nullif(yy, 0)) AS r_squared
FROM moments WHERE n >= 7
"""

GROWTH_SINCE_FIRST_SEEN = f"""
SELECT video_id, s.updated_at AS first_seen, n.updated_at AS last_seen,
       (n.updated_at - s.updated_at)::INT AS days, n.views - s.views AS views_gained,
       n.comments - s.comments AS comments_gained, n.likes - s.likes AS likes_gained,
       views_gained / days AS views_per_day,
       CASE WHEN s.views > 0 THEN views_gained / s.views END AS growth
FROM stored_videos s JOIN ({latest_rows_sql("video_snapshots", "views IS NOT NULL")}) n USING (video_id)
WHERE n.updated_at > s.updated_at
"""

FIRST_SEEN_COHORT_GROWTH = f"""
WITH {_CLOSES_CTE},
gains AS (
    SELECT date_trunc('week', updated_at)::DATE AS cohort_week,
           ((poll_date - updated_at) // 7)::INT AS age_weeks, c.views - s.views AS gain
    FROM closes c JOIN stored_videos s USING (video_id)
    WHERE poll_date >= updated_at AND s.views IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, age_weeks ORDER BY poll_date DESC) = 1
)
SELECT cohort_week, age_weeks, count(*) AS videos, sum(gain)::BIGINT AS total_gain,
       median(gain) AS median_gain
FROM gains GROUP BY cohort_week, age_weeks
"""

TITLE_HISTORY = f"WITH {POLLS_CTE}, {_VERSIONS_CTE} SELECT * FROM versions"


def _views_on_day_sql(day_offset: int) -> str:
    return f"""(
        SELECT views FROM closes c
        WHERE c.video_id = v.video_id AND c.poll_date = v.valid_from::DATE + {day_offset}
    )"""


TITLE_CHANGE_EFFECT = f"""
WITH {_CLOSES_CTE}, {_VERSIONS_CTE}
SELECT *, CASE WHEN gain_before > 0 THEN gain_after / gain_before END AS lift
FROM (
    SELECT v.video_id, v.version_no, v.valid_from::DATE AS change_date,
           b.title AS old_title, v.title AS new_title,
           {_views_on_day_sql(-1)} - {_views_on_day_sql(-8)} AS gain_before,
           {_views_on_day_sql(7)} - {_views_on_day_sql(0)} AS gain_after
    FROM versions v JOIN versions b ON b.video_id = v.video_id AND b.version_no = v.version_no - 1
)
"""

VIEW_MILESTONES = f"""
WITH {POLLS_CTE},
started AS (
    SELECT *, first(views) OVER in_order AS first_views,
           first(observed_at) OVER in_order AS first_at
    FROM polls WHERE views IS NOT NULL
    WINDOW in_order AS (PARTITION BY video_id ORDER BY observed_at, msg_offset)
)
SELECT video_id, milestone, observed_at AS reached_at, views,
       date_sub('second', first_at, observed_at) AS seconds_watched
FROM started JOIN (SELECT (10 ** unnest(range(3, 11)))::BIGINT AS milestone)
  ON first_views < milestone AND views >= milestone
QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY observed_at, msg_offset) = 1
"""

COUNTER_REGRESSIONS = f"""
WITH {POLLS_CTE}
SELECT msg_offset, counter, video_id, observed_at,
       lag(new_value) OVER (PARTITION BY video_id, counter ORDER BY observed_at, msg_offset)
           AS previous_value,
       new_value, new_value = 0 AS to_zero
FROM (UNPIVOT polls ON views, comments, likes INTO NAME counter VALUE new_value)
QUALIFY new_value < previous_value
"""

# The scale factor is a multiple of every divisor, so priority scores compare as exact integers.
POLL_PRIORITIES = f"""
WITH {_CLOSES_CTE},
rises AS (
    SELECT video_id, arg_max(views, poll_date)::HUGEINT - arg_min(views, poll_date) AS rise,
           max(poll_date) - min(poll_date) AS days
    FROM closes WHERE poll_date BETWEEN DATE '2024-03-10' AND DATE '2024-03-17'
    GROUP BY video_id HAVING rise > 0
),
granted AS (
    SELECT video_id FROM rises, range(2, 25) AS polls(k)
    QUALIFY row_number() OVER (
        ORDER BY rise * (420 * 5354228880 // (days * k * (k - 1))) DESC, video_id
    ) <= (SELECT 2 * count(DISTINCT video_id) FROM closes)
)
SELECT video_id, coalesce(rise::DOUBLE / days, 0) AS views_per_day,
       (SELECT 1 + count(*) FROM granted WHERE granted.video_id = v.video_id)::INT AS polls_per_day
FROM (SELECT DISTINCT video_id FROM closes) v LEFT JOIN rises USING (video_id)
"""
