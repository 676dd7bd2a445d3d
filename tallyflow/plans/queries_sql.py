"""Plain SQL statements of what several queries compute, for checking the
DataFrame implementations with an independent engine (DuckDB) over the same
tables, registered as views under their table names.

Each constant is self-contained and names what it computes.
"""

from __future__ import annotations

# Enriched table: per region code, changes against the previous date (0 before
# the first row), with year and month as text.
_ENRICHED_CTE = """
enriched AS (
  SELECT state_code, date, state, cured, death, positive,
         positive - LAG(positive, 1, 0) OVER w AS newly_active,
         cured - LAG(cured, 1, 0) OVER w AS newly_cured,
         death - LAG(death, 1, 0) OVER w AS newly_death,
         strftime(date, '%Y') AS year, strftime(date, '%m') AS month
  FROM region_counts
  WINDOW w AS (PARTITION BY state_code ORDER BY date)
)"""

ENRICHED_COUNTS = f"WITH {_ENRICHED_CTE} SELECT * FROM enriched"

MONTHLY_TOTALS_AFTER_CUTOFF = f"""
WITH {_ENRICHED_CTE}
SELECT year, month,
       CAST(SUM(newly_active) AS BIGINT) AS monthly_active,
       CAST(SUM(newly_death) AS BIGINT) AS monthly_death,
       CAST(SUM(newly_cured) AS BIGINT) AS monthly_cured
FROM enriched WHERE date > DATE '2020-07-31'
GROUP BY year, month ORDER BY year, month"""

MONTHLY_REPORT_FIRST_20 = MONTHLY_TOTALS_AFTER_CUTOFF + " LIMIT 20"

YEARLY_REGION_TOTALS = f"""
WITH {_ENRICHED_CTE}
SELECT year, state, state_code,
       CAST(SUM(newly_active) AS BIGINT) AS total_positive,
       CAST(SUM(newly_death) AS BIGINT) AS total_death,
       CAST(SUM(newly_cured) AS BIGINT) AS total_recoverd
FROM enriched GROUP BY year, state, state_code"""


_CHANGE_OF_TOTAL = {"total_positive": "newly_active", "total_death": "newly_death",
                    "total_recoverd": "newly_cured"}


def _top_ten(total: str) -> str:
    change = _CHANGE_OF_TOTAL[total]
    return f"""
WITH {_ENRICHED_CTE},
totals AS (
  SELECT year, state, state_code, CAST(SUM({change}) AS BIGINT) AS {total}
  FROM enriched GROUP BY year, state, state_code),
ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY year ORDER BY {total} DESC NULLS LAST) AS INT) AS rank
  FROM totals)
SELECT year, state, state_code, {total}, rank FROM ranked WHERE rank <= 10"""


TOP_TEN_REGIONS_BY_CASES = _top_ten("total_positive")
TOP_TEN_REGIONS_BY_DEATHS = _top_ten("total_death")
TOP_TEN_REGIONS_BY_RECOVERIES = _top_ten("total_recoverd")

YEARLY_CASE_RANK_MOVES = f"""
WITH {_ENRICHED_CTE},
totals AS (
  SELECT year, state, state_code, SUM(newly_active) AS total_positive
  FROM enriched GROUP BY year, state, state_code),
ranked AS (
  SELECT year, state, state_code,
         CAST(DENSE_RANK() OVER (PARTITION BY year ORDER BY total_positive DESC) AS INT) AS rank
  FROM totals WHERE total_positive IS NOT NULL)
SELECT r.year, r.state, r.state_code, r.rank, p.rank AS prev_rank, p.rank - r.rank AS change
FROM ranked r LEFT JOIN ranked p
  ON CAST(p.year AS INT) + 1 = CAST(r.year AS INT)
 AND p.state IS NOT DISTINCT FROM r.state AND p.state_code = r.state_code"""

REGION_MONTHLY_TOTALS = f"""
WITH {_ENRICHED_CTE}
SELECT state_code, year, month, COUNT(*) AS days,
       CAST(SUM(newly_active) AS BIGINT) AS monthly_active,
       CAST(SUM(newly_cured) AS BIGINT) AS monthly_cured,
       CAST(SUM(newly_death) AS BIGINT) AS monthly_death
FROM enriched GROUP BY state_code, year, month"""

DAILY_ALL_REGION_TOTALS = f"""
WITH {_ENRICHED_CTE}
SELECT date, COUNT(*) AS regions,
       CAST(SUM(newly_active) AS BIGINT) AS new_positive,
       CAST(SUM(newly_cured) AS BIGINT) AS new_cured,
       CAST(SUM(newly_death) AS BIGINT) AS new_death
FROM enriched GROUP BY date"""

WEEKLY_ALL_REGION_TOTALS = f"""
WITH {_ENRICHED_CTE}
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start,
       COUNT(DISTINCT state_code) AS regions,
       CAST(SUM(newly_active) AS BIGINT) AS new_positive,
       CAST(SUM(newly_cured) AS BIGINT) AS new_cured,
       CAST(SUM(newly_death) AS BIGINT) AS new_death
FROM enriched GROUP BY 1"""

PEAK_RISE_PER_REGION = f"""
WITH {_ENRICHED_CTE},
numbered AS (
  SELECT state_code, date, newly_active,
         ROW_NUMBER() OVER (PARTITION BY state_code ORDER BY date) AS n
  FROM enriched),
ranked AS (
  SELECT state_code, date, newly_active,
         ROW_NUMBER() OVER (PARTITION BY state_code ORDER BY newly_active DESC, date) AS r
  FROM numbered WHERE n > 1 AND newly_active IS NOT NULL)
SELECT state_code, date AS peak_date, newly_active AS peak_active FROM ranked WHERE r = 1"""

LATEST_ROW_PER_REGION = """
SELECT state_code, date, state, cured, death, positive, days FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY state_code ORDER BY date DESC) AS r,
         COUNT(*) OVER (PARTITION BY state_code) AS days
  FROM region_counts) WHERE r = 1"""

COUNTERS_AS_OF_2021_06_30 = """
SELECT state_code, DATE '2021-06-30' AS as_of, date, state, cured, death, positive,
       CAST(DATE '2021-06-30' - date AS INT) AS staleness_days
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY state_code ORDER BY date DESC) AS r
      FROM region_counts WHERE date <= DATE '2021-06-30') WHERE r = 1"""

CALENDAR_FILLED_SERIES = """
WITH spans AS (
  SELECT state_code, MIN(date) AS lo, MAX(date) AS hi FROM region_counts GROUP BY state_code),
days AS (
  SELECT state_code, CAST(d AS DATE) AS date
  FROM spans, generate_series(lo, hi, INTERVAL 1 DAY) AS t(d))
SELECT d.state_code, d.date, r.state, r.cured, r.death, r.positive, r.date <> d.date AS filled
FROM days d ASOF JOIN region_counts r ON d.state_code = r.state_code AND d.date >= r.date"""

ROLLING_SEVEN_DAY_CASES = f"""
WITH {_ENRICHED_CTE}
SELECT a.state_code, a.date, CAST(SUM(b.newly_active) AS BIGINT) AS new_7d, COUNT(b.date) AS rows_7d
FROM enriched a JOIN enriched b
  ON a.state_code = b.state_code AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.state_code, a.date"""

DOWNWARD_CORRECTIONS = f"""
WITH {_ENRICHED_CTE},
marked AS (
  SELECT *, LAG(date) OVER (PARTITION BY state_code ORDER BY date) AS prev_date FROM enriched)
SELECT state_code, date, prev_date, newly_active, newly_cured, newly_death FROM marked
WHERE prev_date IS NOT NULL AND (newly_active < 0 OR newly_cured < 0 OR newly_death < 0)"""

REPORTING_GAPS = """
SELECT state_code, CAST(date + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(next_date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(next_date - date - 1 AS INT) AS missing_days
FROM (SELECT state_code, date, LEAD(date) OVER (PARTITION BY state_code ORDER BY date) AS next_date
      FROM region_counts)
WHERE next_date - date > 1"""

IMPOSSIBLE_COUNTERS = """
SELECT state_code, date, cured, death, positive,
       CASE WHEN cured IS NULL OR death IS NULL OR positive IS NULL THEN 'null_counter'
            WHEN cured < 0 OR death < 0 OR positive < 0 THEN 'negative_counter'
            ELSE 'exceeds_positive' END AS issue
FROM region_counts
WHERE cured IS NULL OR death IS NULL OR positive IS NULL OR cured < 0 OR death < 0 OR positive < 0
   OR CAST(cured AS BIGINT) + death > positive"""

CODES_WITH_SEVERAL_NAMES = """
WITH per_name AS (
  SELECT state_code, state, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS days
  FROM region_counts WHERE state IS NOT NULL GROUP BY state_code, state)
SELECT * FROM per_name WHERE state_code IN (
  SELECT state_code FROM per_name GROUP BY state_code HAVING COUNT(*) >= 2)"""

FIRST_ROW_PER_REGION = """
SELECT state_code, date AS first_date, state, cured, death, positive
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY state_code ORDER BY date) AS r FROM region_counts)
WHERE r = 1"""

YEAR_END_ROWS = """
SELECT state_code, year, date AS last_date, state, cured, death, positive
FROM (SELECT *, strftime(date, '%Y') AS year,
             ROW_NUMBER() OVER (PARTITION BY state_code, strftime(date, '%Y') ORDER BY date DESC) AS r
      FROM region_counts) WHERE r = 1"""

DELTA_SUM_CONSISTENCY = f"""
WITH {_ENRICHED_CTE},
agg AS (
  SELECT state_code, MAX(date) AS last_date, CAST(SUM(newly_active) AS BIGINT) AS sum_active,
         COUNT(CASE WHEN newly_active < 0 THEN 1 END) AS decreases
  FROM enriched GROUP BY state_code)
SELECT a.state_code, a.last_date, r.positive AS last_positive, a.sum_active,
       COALESCE(a.sum_active = r.positive, FALSE) AS consistent, a.decreases
FROM agg a JOIN region_counts r ON r.state_code = a.state_code AND r.date = a.last_date"""

CASE_DOUBLING_TIMES = """
WITH known AS (SELECT state_code, date, positive FROM region_counts WHERE positive IS NOT NULL),
latest AS (
  SELECT state_code, date AS latest_date, positive AS latest_positive
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY state_code ORDER BY date DESC) AS r FROM known)
  WHERE r = 1 AND positive > 0)
SELECT l.state_code, l.latest_date, l.latest_positive, MAX(k.date) AS half_date,
       CAST(l.latest_date - MAX(k.date) AS INT) AS doubling_days
FROM latest l LEFT JOIN known k
  ON k.state_code = l.state_code AND k.date < l.latest_date
 AND CAST(k.positive AS BIGINT) * 2 <= l.latest_positive
GROUP BY l.state_code, l.latest_date, l.latest_positive"""

RANKINGS_BY_MEASURE = f"""
WITH {_ENRICHED_CTE},
totals AS (
  SELECT year, state, state_code, CAST(SUM(newly_active) AS BIGINT) AS p,
         CAST(SUM(newly_death) AS BIGINT) AS d, CAST(SUM(newly_cured) AS BIGINT) AS c
  FROM enriched GROUP BY year, state, state_code),
long AS (
  SELECT 'positive' AS measure, year, state, state_code, p AS total FROM totals
  UNION ALL SELECT 'death', year, state, state_code, d FROM totals
  UNION ALL SELECT 'recovered', year, state, state_code, c FROM totals),
measure_ranks AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY measure, year ORDER BY total DESC NULLS LAST)
                 AS INT) AS rank FROM long)
SELECT * FROM measure_ranks WHERE rank <= 10"""

MONTHLY_REPORT_AS_TEXT = f"""
SELECT year, month, CAST(monthly_active AS VARCHAR) AS monthly_active,
       CAST(monthly_death AS VARCHAR) AS monthly_death,
       CAST(monthly_cured AS VARCHAR) AS monthly_cured
FROM ({MONTHLY_TOTALS_AFTER_CUTOFF})"""
