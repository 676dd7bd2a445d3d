"""Plain SQL statements of what the clean table held when, for checking the DataFrame
implementations with DuckDB over the same tables. They go through all pairs of records or
months, so they suit small tables."""

from __future__ import annotations

from tallyflow.plans.records_sql import first_valid_cte

# A record takes its region-day over if no better one landed before it or with it.
_VERSIONS_CTE = f"""
{first_valid_cte('(SELECT DISTINCT * FROM snapshot_records)', 'source_seq, record_pos, record_id')},
takeovers AS (
  SELECT * FROM rec_ranked r WHERE NOT EXISTS (
    SELECT 1 FROM rec_ranked o
    WHERE o.fcode = r.fcode AND o.d = r.d AND o.landed_at <= r.landed_at AND o.rn < r.rn)),
versions AS (
  SELECT fcode AS state_code, d AS date, landed_at AS valid_from,
         LEAD(landed_at) OVER (PARTITION BY fcode, d ORDER BY landed_at) AS valid_to,
         record_id, fname AS state, cv AS cured, dv AS death, pv AS positive
  FROM takeovers)"""

CLEAN_TABLE_VERSIONS = f"WITH {_VERSIONS_CTE} SELECT * FROM versions"

_KNOWN_CTE = f"""{_VERSIONS_CTE},
months AS (
  SELECT UNNEST(generate_series(date_trunc('month', MIN(landed_at AT TIME ZONE 'UTC')),
                                date_trunc('month', MAX(landed_at AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS m
  FROM snapshot_records),
known AS (
  SELECT m, v.* FROM months, versions v
  WHERE (valid_from AT TIME ZONE 'UTC') < m + INTERVAL 1 MONTH
    AND (valid_to IS NULL OR (valid_to AT TIME ZONE 'UTC') >= m + INTERVAL 1 MONTH))"""

# The monthly report over the clean table as it stood at the end of every month.
MONTHLY_REPORTS_AS_KNOWN = f"""
WITH {_KNOWN_CTE},
changes AS (
  SELECT m, date, positive - LAG(positive, 1, 0) OVER w AS a, death - LAG(death, 1, 0) OVER w AS b,
         cured - LAG(cured, 1, 0) OVER w AS c
  FROM known WINDOW w AS (PARTITION BY m, state_code ORDER BY date)),
reports AS (
  SELECT m, date_trunc('month', date) AS month, SUM(a) AS a, SUM(b) AS b, SUM(c) AS c
  FROM changes WHERE date > DATE '2020-07-31' GROUP BY ALL)
SELECT strftime(n.m, '%Y-%m') AS known_month, strftime(n.month, '%Y') AS year, strftime(n.month, '%m') AS month,
       CAST(n.a AS BIGINT) AS monthly_active, CAST(n.b AS BIGINT) AS monthly_death,
       CAST(n.c AS BIGINT) AS monthly_cured, CAST(n.a - o.a AS BIGINT) AS active_change
FROM reports n LEFT JOIN reports o ON o.month = n.month AND o.m = n.m - INTERVAL 1 MONTH"""

# Region-days per month as known, times the growth of all ages still ahead of the month.
EXPECTED_REGION_DAYS = f"""
WITH {_KNOWN_CTE},
counts AS (
  SELECT datediff('month', DATE '2000-01-01', m) AS k, datediff('month', DATE '2000-01-01', date) AS month,
         COUNT(*) AS n
  FROM known GROUP BY ALL),
reports AS (SELECT *, k - month AS age FROM counts WHERE month <= k),
steps AS (
  SELECT o.age, n.k AS seen, o.n AS n, n.n AS next
  FROM reports o JOIN reports n ON n.month = o.month AND n.age = o.age + 1),
growth AS (
  SELECT c.k, s.age, SUM(next) / SUM(n) AS g
  FROM (SELECT DISTINCT k FROM reports) c JOIN steps s ON s.seen <= c.k GROUP BY ALL),
oldest AS (SELECT k, MAX(age) AS oldest FROM reports GROUP BY k)
SELECT strftime(DATE '2000-01-01' + to_months(CAST(r.k AS INTEGER)), '%Y-%m') AS known_month,
       strftime(DATE '2000-01-01' + to_months(CAST(r.month AS INTEGER)), '%Y-%m') AS month, r.n AS known_days,
       r.n * COALESCE((SELECT product(g.g) FROM growth g
                       WHERE g.k = r.k AND g.age >= r.age AND g.age < o.oldest), 1) AS expected_days
FROM reports r JOIN oldest o ON o.k = r.k"""

# Rejected records that are valid once dates may be unpadded or day-first and counts may use
# full-width or mathematical digits and single underscores; the first one of each region-day
# that no strictly valid record has. Other scripts' digits are not restated here.
_COUNT = """regexp_replace(trim(translate({0}, '０１２３４５６７８９𝟎𝟏𝟐𝟑𝟒𝟓𝟔𝟕𝟖𝟗', '01234567890123456789')), '([0-9])_', '\\1', 'g')"""
_LENIENT = f"""(SELECT DISTINCT * REPLACE (
  CASE WHEN regexp_full_match(date_key, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
       THEN concat_ws('-', split_part(date_key, '-', 1), lpad(split_part(date_key, '-', 2), 2, '0'),
                      lpad(split_part(date_key, '-', 3), 2, '0'))
       WHEN regexp_full_match(date_key, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
       THEN concat_ws('-', split_part(date_key, '-', 3), split_part(date_key, '-', 2), split_part(date_key, '-', 1))
       ELSE date_key END AS date_key,
  {_COUNT.format('cured')} AS cured, {_COUNT.format('death')} AS death, {_COUNT.format('positive')} AS positive)
  FROM snapshot_records)"""

RECOVERED_RECORDS = f"""
WITH {first_valid_cte('snapshot_records', 'source_seq, record_pos')},
{first_valid_cte(_LENIENT, 'source_seq, record_pos, record_id').replace('rec_', 'lenient_')}
SELECT record_id, fcode AS state_code, d AS date, fname AS state, cv AS cured, dv AS death, pv AS positive
FROM lenient_ranked l
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM rec_ranked r WHERE r.fcode = l.fcode AND r.d = l.d)"""

_BAD_FILES = f"""
SELECT source_seq FROM (
  WITH {first_valid_cte('snapshot_records', 'record_id')} SELECT DISTINCT source_seq, record_id, reason FROM rec_ruled)
GROUP BY source_seq HAVING 5 * count(reason) >= count(*)"""


def _first_valid(files: str) -> str:
    order = 'source_seq, record_pos, record_id'
    return f"""WITH {first_valid_cte(f'(SELECT * FROM snapshot_records {files})', order)}
  SELECT fcode AS state_code, d AS date, record_id, fname AS state, cv AS cured, dv AS death, pv AS positive
  FROM rec_ranked WHERE rn = 1"""


#: Region-days whose record changes when files with a fifth of bad records are left out.
CHANGES_WITHOUT_BAD_FILES = f"""
WITH bad AS MATERIALIZED ({_BAD_FILES}),
before AS ({_first_valid('')}),
after AS ({_first_valid('WHERE source_seq NOT IN (SELECT source_seq FROM bad)')})
SELECT state_code, date, b.record_id AS old_record_id, a.record_id AS new_record_id, a.state, a.cured, a.death, a.positive
FROM before b LEFT JOIN after a USING (state_code, date) WHERE a.record_id IS DISTINCT FROM b.record_id
"""
