-- Percentiles picked from each week's sorted latencies.
WITH weeks AS (
    SELECT date_trunc('week', opened_at)::DATE AS week_start,
           count(*) AS n_traces,
           count(*) FILTER (confirmed_at < opened_at) AS n_negative,
           list_sort(list((epoch_us(confirmed_at) - epoch_us(opened_at)) / 1e6)) AS latencies
    FROM trace_milestones
    WHERE opened_at IS NOT NULL AND confirmed_at IS NOT NULL
    GROUP BY week_start
)
SELECT week_start, n_traces, n_negative,
       latencies[(50 * n_traces + 99) // 100] AS p50_seconds,
       latencies[(95 * n_traces + 99) // 100] AS p95_seconds,
       latencies[(99 * n_traces + 99) // 100] AS p99_seconds,
       latencies[-1] AS max_seconds
FROM weeks
