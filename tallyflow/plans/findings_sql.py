"""Plain SQL statements of the queries that compare a table with another state of itself."""

from __future__ import annotations

from tallyflow.plans.queries_sql import (
    DOWNWARD_CORRECTIONS,
    ENRICHED_COUNTS,
    IMPOSSIBLE_COUNTERS,
    REPORTING_GAPS,
)
from tallyflow.plans.records_sql import CLEAN_TABLE, first_valid_cte

MONTHLY_OUTCOME_RATES = f"""
WITH months AS (
  SELECT state_code, year, month, newly_active AS a, newly_cured AS c, newly_death AS d
  FROM ({ENRICHED_COUNTS}) WHERE date > DATE '2020-07-31'),
sums AS (
  SELECT state_code, year, month, SUM(a) AS a, SUM(c) AS c, SUM(d) AS d FROM months GROUP BY ALL
  UNION ALL
  SELECT NULL, year, month, SUM(a), SUM(c), SUM(d) FROM months GROUP BY year, month)
SELECT CAST(state_code AS BIGINT) AS state_code, year, month, CAST(a AS BIGINT) AS new_positive,
       CAST(c AS BIGINT) AS new_cured, CAST(d AS BIGINT) AS new_death,
       CASE WHEN a > 0 THEN CAST(c AS DOUBLE) / a END AS recovery_rate,
       CASE WHEN a > 0 THEN CAST(d AS DOUBLE) / a END AS death_rate
FROM sums"""

REGION_QUALITY_COUNTS = f"""
SELECT r.state_code, COALESCE(g.n, 0) AS gap_days, COALESCE(c.n, 0) AS corrections, r.names,
       COALESCE(b.n, 0) AS bad_counter_rows
FROM (SELECT state_code, COUNT(DISTINCT state) AS names FROM region_counts GROUP BY state_code) r
LEFT JOIN (SELECT state_code, SUM(missing_days) AS n FROM ({REPORTING_GAPS}) GROUP BY state_code) g USING (state_code)
LEFT JOIN (SELECT state_code, COUNT(*) AS n FROM ({DOWNWARD_CORRECTIONS}) GROUP BY state_code) c USING (state_code)
LEFT JOIN (SELECT state_code, COUNT(*) AS n FROM ({IMPOSSIBLE_COUNTERS}) GROUP BY state_code) b USING (state_code)"""

VALUES_PER_REVISION = f"""
WITH {first_valid_cte('snapshot_records', 'source_seq, record_pos')},
one AS (
  SELECT DISTINCT ON (feed, fcode, d, source_seq) regexp_extract(source, '^[^:]+://[^/]*/([^/]*)', 1) AS feed,
         fcode, d, source_seq, cv, dv, pv
  FROM rec_ranked ORDER BY feed, fcode, d, source_seq, record_pos, record_id)
SELECT feed, fcode AS state_code, d AS date, CAST(ROW_NUMBER() OVER w AS INT) AS revision, source_seq,
       cv AS cured, dv AS death, pv AS positive, CAST(pv AS BIGINT) - LAG(pv) OVER w AS positive_change
FROM one WINDOW w AS (PARTITION BY feed, fcode, d ORDER BY source_seq)
QUALIFY COUNT(*) OVER (PARTITION BY feed, fcode, d) > 1"""

FILES_GONE_BETWEEN_POLLS = """
WITH usable AS (
  SELECT DISTINCT ON (poll_id) * FROM listing_polls
  WHERE http_status = 200 AND payload.tree.items IS NOT NULL),
pairs AS (
  SELECT *, LEAD(poll_id) OVER w AS next_poll_id FROM usable
  WINDOW w AS (PARTITION BY feed_id ORDER BY polled_at, poll_id)),
files AS (SELECT DISTINCT poll_id, UNNEST(payload.tree.items).path AS path FROM usable)
SELECT p.feed_id, f.path, p.poll_id AS last_poll_id, p.polled_at AS last_seen_at, n.poll_id AS next_poll_id,
       n.polled_at AS gone_at
FROM pairs p JOIN usable n ON n.poll_id = p.next_poll_id JOIN files f ON f.poll_id = p.poll_id
WHERE f.path IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM files g WHERE g.poll_id = n.poll_id AND g.path = f.path)"""

CHANGES_BY_REFRESH = f"""
SELECT COALESCE(o.state_code, n.state_code) AS state_code, COALESCE(o.date, n.date) AS date,
       CASE WHEN o.date IS NULL THEN 'added' WHEN n.date IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.state AS old_state, n.state AS new_state, o.cured AS old_cured, n.cured AS new_cured,
       o.death AS old_death, n.death AS new_death, o.positive AS old_positive, n.positive AS new_positive
FROM region_counts o FULL JOIN ({CLEAN_TABLE}) n ON o.state_code = n.state_code AND o.date = n.date
WHERE o.date IS NULL OR n.date IS NULL OR o.state IS DISTINCT FROM n.state OR o.cured IS DISTINCT FROM n.cured
   OR o.death IS DISTINCT FROM n.death OR o.positive IS DISTINCT FROM n.positive"""

#: Runs of each feed's landings at most 48 hours apart.
FEED_SESSIONS = """
WITH landed AS (
  SELECT DISTINCT regexp_extract(source, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/([^/]*)', 1) AS feed, landed_at, source_seq
  FROM snapshot_records),
opened AS (
  SELECT *, landed_at - lag(landed_at) OVER (PARTITION BY feed ORDER BY landed_at, source_seq) > INTERVAL 48 HOURS AS opens
  FROM landed),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY feed ORDER BY landed_at, source_seq) AS session FROM opened),
sessions AS (
  SELECT feed, min(landed_at) AS session_start, max(landed_at) AS session_end, count(DISTINCT source_seq) AS files
  FROM numbered GROUP BY feed, session)
SELECT *, lead(session_start) OVER (PARTITION BY feed ORDER BY session_start) AS resumed_at FROM sessions
"""
