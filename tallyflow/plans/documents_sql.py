"""Plain SQL statements of the manifest and document queries, for checking the
DataFrame implementations with DuckDB (tables registered as views).  Documents
are judged with DuckDB's own JSON functions: a current document is a valid
JSON array whose elements are all objects; a legacy document (first non-blank
character '{') is one after dropping one trailing comma and adding brackets."""

from __future__ import annotations

from tallyflow.plans.records_sql import first_valid_cte

MANIFEST_CTE = """
listing AS (SELECT DISTINCT * FROM feed_listings),
items AS (
  SELECT listing_id, base_url, it.name AS name, it.path AS path, pos,
         substr(it.name, 1, 10) AS date_key
  FROM (SELECT listing_id, base_url, unnest(payload.tree.items) AS it,
               generate_subscripts(payload.tree.items, 1) AS pos FROM listing)
  WHERE it.name IS NOT NULL),
per_key AS (
  SELECT listing_id, date_key, MIN(pos) AS first_pos,
         arg_max(name, pos) AS name, arg_max(path, pos) AS path,
         arg_max(base_url || path, pos) AS source
  FROM items GROUP BY listing_id, date_key),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY first_pos) - 1 AS INT)
              AS manifest_pos,
         COUNT(*) OVER (PARTITION BY listing_id) AS n_keys
  FROM per_key),
alias AS (SELECT * FROM ranked WHERE date_key = '28-07-2020'),
manifest AS (
  SELECT r.listing_id, r.date_key, COALESCE(a.name, r.name) AS name,
         COALESCE(a.path, r.path) AS path, COALESCE(a.source, r.source) AS source, r.manifest_pos
  FROM ranked r LEFT JOIN alias a ON a.listing_id = r.listing_id AND r.date_key = '2020-07-28'
  UNION ALL
  SELECT a.listing_id, '2020-07-28', a.name, a.path, a.source, CAST(a.n_keys AS INT)
  FROM alias a WHERE NOT EXISTS (
    SELECT 1 FROM ranked r WHERE r.listing_id = a.listing_id AND r.date_key = '2020-07-28'))"""

RESOLVED_MANIFEST = f"WITH {MANIFEST_CTE} SELECT * FROM manifest"

DOCS_CTE = MANIFEST_CTE + """,
good AS (SELECT * FROM snapshot_envelopes WHERE http_status = 200 AND payload IS NOT NULL),
latest AS (
  SELECT listing_id, path, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
  FROM good GROUP BY listing_id, path),
docs AS (
  SELECT m.*, l.fetch_id, array_to_string(g.payload.blob.rawLines, '') AS text
  FROM manifest m JOIN latest l USING (listing_id, path) JOIN good g ON g.fetch_id = l.fetch_id),
routed AS (
  SELECT *, regexp_extract(text, '^\\s*(\\S)', 1) AS first_char,
         '[' || regexp_replace(text, ',\\s*$', '') || ']' AS legacy_body FROM docs),
judged AS (
  SELECT *,
    CASE WHEN first_char = '[' AND json_valid(text) AND json_type(text) = 'ARRAY'
              AND COALESCE(list_bool_and(list_transform(json_extract(text, '$[*]'),
                                                        lambda x: json_type(x) = 'OBJECT')), TRUE)
         THEN CASE WHEN json_array_length(text) = 0 THEN 'empty' ELSE 'current' END
         WHEN first_char = '{' AND json_valid(legacy_body)
              AND COALESCE(list_bool_and(list_transform(json_extract(legacy_body, '$[*]'),
                                                        lambda x: json_type(x) = 'OBJECT')), TRUE)
         THEN 'legacy'
         ELSE 'malformed' END AS format
  FROM routed),
current_recs AS (
  SELECT listing_id, date_key, source, manifest_pos,
         CAST(generate_subscripts(json_extract(text, '$[*]'), 1) - 1 AS INT) AS record_pos,
         unnest(json_extract(text, '$[*]')) AS rec
  FROM judged WHERE format = 'current'),
legacy_recs AS (
  SELECT listing_id, date_key, source, manifest_pos,
         CAST(generate_subscripts(json_extract(legacy_body, '$[*]'), 1) - 1 AS INT) AS record_pos,
         unnest(json_extract(legacy_body, '$[*]')) AS rec
  FROM judged WHERE format = 'legacy'),
legacy_flat AS (
  SELECT l.listing_id, l.date_key, l.source, l.manifest_pos, l.record_pos,
         json_extract_string(rec, '$.value.state') AS abbr,
         a.region_code AS state_code, a.region_name AS state_name,
         json_extract_string(rec, '$.value.cured') AS cured,
         json_extract_string(rec, '$.value.death') AS death,
         json_extract_string(rec, '$.value.confirmed') AS positive
  FROM legacy_recs l LEFT JOIN region_abbrevs a ON a.abbr = json_extract_string(rec, '$.value.state'))"""

DECODED_RECORDS = f"""WITH {DOCS_CTE}
SELECT listing_id, date_key, source, manifest_pos, record_pos,
       json_extract_string(rec, '$.state_code') AS state_code,
       json_extract_string(rec, '$.state_name') AS state_name,
       json_extract_string(rec, '$.cured') AS cured,
       json_extract_string(rec, '$.death') AS death,
       json_extract_string(rec, '$.positive') AS positive
FROM current_recs
UNION ALL
SELECT listing_id, date_key, source, manifest_pos, record_pos, state_code, state_name, cured,
       death, positive
FROM legacy_flat WHERE state_code IS NOT NULL"""

LEGACY_RECORDS = f"""WITH {DOCS_CTE}
SELECT listing_id, date_key, record_pos, abbr, state_code, state_name, cured, death, positive,
       CASE WHEN state_code IS NULL THEN 'unknown_abbreviation' END AS reason
FROM legacy_flat"""

FORMAT_CENSUS = f"""WITH {DOCS_CTE}
SELECT m.listing_id, COALESCE(j.format, 'not_fetched') AS format, COUNT(*) AS files
FROM manifest m LEFT JOIN judged j USING (listing_id, date_key)
GROUP BY ALL"""

MALFORMED_DOCUMENTS = f"""WITH {DOCS_CTE}
SELECT listing_id, date_key, source, fetch_id, 'malformed_document' AS reason
FROM judged WHERE format = 'malformed'"""

UNFETCHED_FILES = f"""WITH {MANIFEST_CTE},
tries AS (
  SELECT listing_id, path, COUNT(*) AS attempts,
         arg_max(http_status, (fetched_at, fetch_id)) AS last_status,
         bool_or(http_status = 200 AND payload IS NOT NULL) AS ok
  FROM snapshot_envelopes GROUP BY listing_id, path)
SELECT m.listing_id, m.date_key, m.path, COALESCE(t.attempts, 0) AS attempts, t.last_status
FROM manifest m LEFT JOIN tries t USING (listing_id, path)
WHERE t.ok IS NOT TRUE"""

FEED_DAYS_PER_MONTH = f"""WITH {DOCS_CTE}
SELECT l.feed_id, substr(j.date_key, 1, 7) AS month, COUNT(DISTINCT j.date_key) AS days,
       COUNT(DISTINCT CASE WHEN j.format = 'malformed' THEN j.date_key END) AS malformed
FROM judged j JOIN (SELECT DISTINCT listing_id, feed_id FROM feed_listings) l USING (listing_id)
WHERE regexp_full_match(j.date_key, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND TRY_STRPTIME(j.date_key, '%Y-%m-%d') IS NOT NULL
GROUP BY ALL"""

REFETCH_DIFFERENCES = """
WITH good AS (SELECT * FROM snapshot_envelopes WHERE http_status = 200 AND payload IS NOT NULL),
pairs AS (
  SELECT listing_id, path, arg_min(fetch_id, (fetched_at, fetch_id)) AS first_id,
         arg_max(fetch_id, (fetched_at, fetch_id)) AS latest_id
  FROM good GROUP BY listing_id, path HAVING COUNT(*) >= 2),
sides AS (
  SELECT listing_id, path, first_id AS fetch_id, 'first' AS side FROM pairs
  UNION ALL SELECT listing_id, path, latest_id, 'latest' FROM pairs),
docs AS (
  SELECT s.*, array_to_string(g.payload.blob.rawLines, '') AS text
  FROM sides s JOIN good g USING (fetch_id)),
valid AS (
  SELECT * FROM docs
  WHERE regexp_extract(text, '^\\s*(\\S)', 1) = '[' AND json_valid(text)
    AND json_type(text) = 'ARRAY'
    AND COALESCE(list_bool_and(list_transform(json_extract(text, '$[*]'),
                                              lambda x: json_type(x) = 'OBJECT')), TRUE)),
both_valid AS (SELECT listing_id, path FROM valid GROUP BY ALL HAVING COUNT(*) = 2),
recs AS (
  SELECT listing_id, path, side, generate_subscripts(json_extract(text, '$[*]'), 1) AS pos,
         unnest(json_extract(text, '$[*]')) AS rec
  FROM valid SEMI JOIN both_valid USING (listing_id, path)),
firsts AS (
  SELECT listing_id, path, side, json_extract_string(rec, '$.state_code') AS state_code,
         arg_min(json_extract_string(rec, '$.positive'), pos) AS positive,
         arg_min(json_extract_string(rec, '$.cured'), pos) AS cured,
         arg_min(json_extract_string(rec, '$.death'), pos) AS death
  FROM recs WHERE json_extract_string(rec, '$.state_code') IS NOT NULL GROUP BY ALL),
a AS (SELECT * FROM firsts WHERE side = 'first'),
b AS (SELECT * FROM firsts WHERE side = 'latest')
SELECT COALESCE(a.listing_id, b.listing_id) AS listing_id, COALESCE(a.path, b.path) AS path,
       COALESCE(a.state_code, b.state_code) AS state_code,
       a.positive AS first_positive, b.positive AS latest_positive,
       a.cured AS first_cured, b.cured AS latest_cured, a.death AS first_death,
       b.death AS latest_death
FROM a FULL JOIN b USING (listing_id, path, state_code)
WHERE a.side IS NULL OR b.side IS NULL OR a.positive IS DISTINCT FROM b.positive
   OR a.cured IS DISTINCT FROM b.cured OR a.death IS DISTINCT FROM b.death"""


INGESTED_CLEAN_TABLE = f"""WITH {DOCS_CTE},
decoded AS (
  SELECT listing_id, date_key, manifest_pos, record_pos,
         json_extract_string(rec, '$.state_code') AS state_code,
         json_extract_string(rec, '$.state_name') AS state_name,
         json_extract_string(rec, '$.cured') AS cured,
         json_extract_string(rec, '$.death') AS death,
         json_extract_string(rec, '$.positive') AS positive
  FROM current_recs
  UNION ALL
  SELECT listing_id, date_key, manifest_pos, record_pos, state_code, state_name, cured, death,
         positive
  FROM legacy_flat WHERE state_code IS NOT NULL),
{first_valid_cte('decoded', 'listing_id, manifest_pos, record_pos')}
SELECT fcode AS state_code, d AS date, fname AS state, cv AS cured, dv AS death, pv AS positive
FROM rec_ranked WHERE rn = 1"""


FULL_REFRESH_RANKINGS = f"""WITH {DOCS_CTE},
decoded AS (
  SELECT listing_id, date_key, manifest_pos, record_pos,
         json_extract_string(rec, '$.state_code') AS state_code,
         json_extract_string(rec, '$.state_name') AS state_name,
         json_extract_string(rec, '$.cured') AS cured,
         json_extract_string(rec, '$.death') AS death,
         json_extract_string(rec, '$.positive') AS positive
  FROM current_recs
  UNION ALL
  SELECT listing_id, date_key, manifest_pos, record_pos, state_code, state_name, cured, death,
         positive
  FROM legacy_flat WHERE state_code IS NOT NULL),
{first_valid_cte('decoded', 'listing_id, manifest_pos, record_pos')},
clean AS (
  SELECT CAST(fcode AS BIGINT) AS state_code, d AS date, fname AS state, cv AS cured,
         dv AS death, pv AS positive
  FROM rec_ranked WHERE rn = 1),
enriched AS (
  SELECT *, positive - LAG(positive, 1, 0) OVER w AS newly_active,
         cured - LAG(cured, 1, 0) OVER w AS newly_cured,
         death - LAG(death, 1, 0) OVER w AS newly_death, strftime(date, '%Y') AS year
  FROM clean WINDOW w AS (PARTITION BY state_code ORDER BY date)),
totals AS (
  SELECT year, state, state_code, CAST(SUM(newly_active) AS BIGINT) AS p,
         CAST(SUM(newly_death) AS BIGINT) AS d, CAST(SUM(newly_cured) AS BIGINT) AS c
  FROM enriched GROUP BY ALL),
long AS (
  SELECT 'positive' AS measure, year, state, state_code, p AS total FROM totals
  UNION ALL SELECT 'death', year, state, state_code, d FROM totals
  UNION ALL SELECT 'recovered', year, state, state_code, c FROM totals),
measure_ranks AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY measure, year ORDER BY total DESC NULLS LAST)
                 AS INT) AS rank FROM long)
SELECT * FROM measure_ranks WHERE rank <= 10"""
