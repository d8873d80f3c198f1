-- The traces open at each opening instant, and each day's peak.
WITH waits AS (
    SELECT trace_id, opened_at, least(confirmed_at, opened_at + INTERVAL 24 HOUR) AS closed_at
    FROM trace_milestones
    WHERE closed_at > opened_at
), openings AS (
    SELECT w.trace_id, w.opened_at, count(*) AS n_open
    FROM waits w
    JOIN waits other ON other.opened_at <= w.opened_at AND other.closed_at > w.opened_at
    GROUP BY ALL
)
SELECT opened_at::DATE AS day, count(*) AS n_opened, max(n_open) AS peak_open,
       first(opened_at ORDER BY n_open DESC, opened_at) AS peak_time
FROM openings
GROUP BY day
