"""Plain SQL statements of the exact analytics queries, for checking the
DataFrame implementations with DuckDB over the same tables."""

from __future__ import annotations

from tallyflow.plans.queries_sql import _ENRICHED_CTE

ROBUST_RISE_SCORES = f"""
WITH {_ENRICHED_CTE},
numbered AS (
  SELECT state_code, date, newly_active,
         ROW_NUMBER() OVER (PARTITION BY state_code ORDER BY date) AS n FROM enriched),
rises AS (SELECT * FROM numbered WHERE n > 1 AND newly_active IS NOT NULL),
med AS (SELECT state_code, median(newly_active) AS m FROM rises GROUP BY state_code),
mad AS (
  SELECT r.state_code, median(abs(r.newly_active - m.m)) AS mad
  FROM rises r JOIN med m USING (state_code) GROUP BY r.state_code),
scored AS (
  SELECT r.state_code, r.date, r.newly_active, CAST(m.m AS DOUBLE) AS median,
         CAST(d.mad AS DOUBLE) AS mad,
         CASE WHEN d.mad <> 0 THEN (r.newly_active - m.m) / (1.4826 * d.mad) END AS score
  FROM rises r JOIN med m USING (state_code) JOIN mad d USING (state_code))
SELECT *, COALESCE(abs(score) > 5, FALSE) AS outlier FROM scored"""

CODES_LINKED_BY_NAMES = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT state_code, state FROM region_counts WHERE state IS NOT NULL),
links AS (
  SELECT DISTINCT a.state_code AS src, b.state_code AS dst
  FROM edges a JOIN edges b ON a.state = b.state),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst),
codes AS (SELECT DISTINCT state_code FROM region_counts),
labels AS (
  SELECT c.state_code, COALESCE(MIN(r.dst), c.state_code) AS cluster_id
  FROM codes c LEFT JOIN reach r ON r.src = c.state_code GROUP BY c.state_code),
sizes AS (SELECT cluster_id, COUNT(*) AS cluster_size FROM labels GROUP BY cluster_id),
name_counts AS (
  SELECT l.cluster_id, COUNT(DISTINCT e.state) AS names
  FROM labels l JOIN edges e USING (state_code) GROUP BY l.cluster_id)
SELECT l.state_code, l.cluster_id, s.cluster_size, COALESCE(n.names, 0) AS names
FROM labels l JOIN sizes s USING (cluster_id) LEFT JOIN name_counts n USING (cluster_id)"""

NEAREST_NATIONAL_NAMES = """
WITH ref AS (SELECT DISTINCT region_name FROM region_abbrevs WHERE region_name IS NOT NULL),
cands AS (
  SELECT DISTINCT state_name AS raw_name FROM snapshot_records
  WHERE state_name IS NOT NULL AND state_name <> ''
    AND state_name NOT IN (SELECT region_name FROM ref)),
scored AS (
  SELECT raw_name, region_name, levenshtein(raw_name, region_name) AS d FROM cands, ref),
best AS (
  SELECT raw_name, arg_min(region_name, (d, region_name)) AS suggestion, MIN(d) AS distance
  FROM scored GROUP BY raw_name)
SELECT raw_name, suggestion, CAST(distance AS INT) AS distance FROM best
WHERE distance BETWEEN 1 AND 2"""
