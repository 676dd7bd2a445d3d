"""Plain SQL statements of the record-cleaning queries, for checking the
DataFrame implementations with DuckDB over the same tables (views named after
the tables).  The rules are restated independently here: strict integers
(trimmed spaces, optional sign, ASCII digits, 32-bit range), real ISO dates,
sentinel '00', code fixes 25->26 and the 2022-01-12 Andovar Plains override,
footnote markers and the exact name-fix map, names of at most 255 characters,
and the first valid record per fixed code and day."""

from __future__ import annotations


def _int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS INTEGER) END")


_DATE = ("CASE WHEN regexp_full_match(date_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
         "THEN CAST(TRY_STRPTIME(date_key, '%Y-%m-%d') AS DATE) END")

_FIXED_NAME = """CASE WHEN suffix(state_name, '*') THEN split_part(state_name, '*', 1)
     WHEN state_name = 'Corvalle Hils' THEN 'Corvalle Hills'
     WHEN state_name = 'Old Tarrow' THEN 'Tarrow'
     WHEN state_name IN ('East Fenmark', 'West Fenmark') THEN 'Fenmark Union'
     WHEN state_name = 'Karovssa' THEN 'Karvossa'
     WHEN state_name = 'Telmarsh' THEN 'Tellmarsh'
     ELSE state_name END"""

_FIXED_CODE = f"""CASE WHEN state_code = '25' THEN 26
     WHEN state_name = 'Andovar Plains' AND date_key = '2022-01-12' THEN 28
     ELSE {_int('state_code')} END"""

_TYPE_REASON = f"""CASE WHEN {_DATE} IS NULL THEN 'invalid_date'
     WHEN {_int('state_code')} IS NULL THEN 'invalid_state_code'
     WHEN {_int('cured')} IS NULL THEN 'invalid_cured'
     WHEN {_int('death')} IS NULL THEN 'invalid_death'
     WHEN {_int('positive')} IS NULL THEN 'invalid_positive' END"""



def first_valid_cte(table: str, order: str) -> str:
    """CTEs ``rec_ruled`` and ``rec_ranked`` over ``table``; ``rn = 1`` marks the clean row."""
    return f"""
rec_ruled AS (
  SELECT r.*, {_DATE} AS d, {_FIXED_CODE} AS fcode, {_FIXED_NAME} AS fname,
         {_int('cured')} AS cv, {_int('death')} AS dv, {_int('positive')} AS pv,
         COALESCE({_TYPE_REASON},
           CASE WHEN state_code = '00' THEN 'sentinel_code'
                WHEN state_name IS NULL OR state_name = '' OR length({_FIXED_NAME}) > 255
                THEN 'invalid_name' END) AS reason
  FROM {table} r),
rec_ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY fcode, d ORDER BY {order}) AS rn
  FROM rec_ruled WHERE reason IS NULL)"""


CLASSIFIED_CTE = f"""
ruled AS (
  SELECT r.*, {_DATE} AS d, {_FIXED_CODE} AS fcode, {_FIXED_NAME} AS fname,
         {_int('cured')} AS cv, {_int('death')} AS dv, {_int('positive')} AS pv,
         COALESCE({_TYPE_REASON},
           CASE WHEN state_code = '00' THEN 'sentinel_code'
                WHEN state_name IS NULL OR state_name = '' OR length({_FIXED_NAME}) > 255
                THEN 'invalid_name' END) AS reason
  FROM snapshot_records r),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY fcode, d ORDER BY source_seq, record_pos) AS rn
  FROM ruled WHERE reason IS NULL),
classified AS (
  SELECT k.*, CASE WHEN k.rn = 1 THEN 'clean' ELSE 'duplicate_key' END AS outcome,
         w.record_id AS kept_record_id, w.source_seq AS kept_source_seq,
         w.record_pos AS kept_record_pos
  FROM ranked k JOIN ranked w ON w.fcode = k.fcode AND w.d = k.d AND w.rn = 1
  UNION ALL
  SELECT *, NULL AS rn, reason AS outcome, NULL, NULL, NULL FROM ruled WHERE reason IS NOT NULL)"""

RECORD_OUTCOMES = f"""WITH {CLASSIFIED_CTE}
SELECT record_id, source_seq, record_pos, outcome,
       CASE WHEN outcome = 'clean' THEN fcode END AS state_code,
       CASE WHEN outcome = 'clean' THEN fname END AS state,
       CASE WHEN outcome = 'clean' THEN d END AS date
FROM classified"""

CLEAN_TABLE = f"""WITH {CLASSIFIED_CTE}
SELECT fcode AS state_code, d AS date, fname AS state, cv AS cured, dv AS death, pv AS positive
FROM classified WHERE outcome = 'clean'"""

REJECTED_RECORDS = f"""WITH {CLASSIFIED_CTE}
SELECT record_id, state_code, state_name, cured, death, positive, date_key, source, record_pos,
       outcome AS reason
FROM classified WHERE outcome <> 'clean'"""

REJECTED_RECORDS_TWO_RUNS = f"""WITH {CLASSIFIED_CTE}
SELECT run, record_id, state_code, state_name, cured, death, positive, date_key, source,
       record_pos, outcome AS reason
FROM classified, (VALUES (1), (2)) AS runs(run) WHERE outcome <> 'clean'"""

TYPE_CHECK_REASONS = f"""
SELECT record_id, source_seq, record_pos, {_TYPE_REASON} AS reason FROM snapshot_records"""

SENTINEL_CODE_RECORDS = f"""
SELECT record_id, source, record_pos, state_name FROM snapshot_records
WHERE ({_TYPE_REASON}) IS NULL AND state_code = '00'"""

CODE_FIXES = f"""
SELECT record_id, source_seq, record_pos, state_code AS raw_code, {_FIXED_CODE} AS fixed_code,
       (state_code = '25' OR (state_name = 'Andovar Plains' AND date_key = '2022-01-12'))
         IS TRUE AS changed
FROM snapshot_records WHERE ({_TYPE_REASON}) IS NULL AND state_code <> '00'"""

NAME_FIXES = f"""
SELECT state_name AS raw_name, {_FIXED_NAME} AS fixed_name, COUNT(*) AS records
FROM snapshot_records WHERE state_name IS NOT NULL AND state_name <> ''
GROUP BY state_name"""

DUPLICATES_WITH_KEPT_RECORD = f"""WITH {CLASSIFIED_CTE}
SELECT record_id, source_seq, record_pos, fcode AS state_code, d AS date,
       kept_record_id, kept_source_seq, kept_record_pos
FROM classified WHERE outcome = 'duplicate_key'"""

_FEED = "regexp_extract(source, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/([^/]*)', 1)"

OUTCOMES_PER_FEED_MONTH = f"""WITH {CLASSIFIED_CTE}
SELECT {_FEED} AS feed,
       CASE WHEN outcome <> 'invalid_date' THEN substr(date_key, 1, 7) END AS month,
       outcome, COUNT(*) AS records
FROM classified GROUP BY ALL"""

CONFLICTING_KEY_VALUES = f"""WITH {CLASSIFIED_CTE}
SELECT fcode AS state_code, d AS date, COUNT(*) AS records,
       COUNT(DISTINCT (cv, dv, pv)) AS versions, MIN(pv) AS min_positive,
       MAX(pv) AS max_positive, MAX(CASE WHEN outcome = 'clean' THEN pv END) AS kept_positive
FROM classified WHERE outcome IN ('clean', 'duplicate_key')
GROUP BY fcode, d HAVING COUNT(DISTINCT (cv, dv, pv)) > 1"""

CODE_TEXT_COLLISIONS = f"""WITH {CLASSIFIED_CTE}
SELECT fcode AS state_code, d AS date, list_sort(list_distinct(list(state_code))) AS raw_codes,
       COUNT(*) AS records
FROM classified WHERE outcome IN ('clean', 'duplicate_key')
GROUP BY fcode, d HAVING COUNT(DISTINCT state_code) >= 2"""

FILE_REJECT_RATES = f"""WITH {CLASSIFIED_CTE}
SELECT source_seq, ANY_VALUE(source) AS source, ANY_VALUE(date_key) AS date_key,
       COUNT(*) AS records, COUNT(CASE WHEN outcome = 'clean' THEN 1 END) AS clean,
       COUNT(*) - COUNT(CASE WHEN outcome = 'clean' THEN 1 END) AS rejected
FROM classified GROUP BY source_seq"""

LATE_FILES_PER_FEED_MONTH = f"""
WITH files AS (
  SELECT source_seq, ANY_VALUE(source) AS source, ANY_VALUE(date_key) AS date_key,
         MIN(landed_at) AS landed_at
  FROM snapshot_records WHERE {_DATE} IS NOT NULL GROUP BY source_seq),
lags AS (
  SELECT {_FEED} AS feed, substr(date_key, 1, 7) AS month,
         CAST(floor((epoch(landed_at) - epoch(CAST(date_key AS DATE)::TIMESTAMP)) / 86400) AS INT) AS lag
  FROM files)
SELECT feed, month, COUNT(*) AS files, COUNT(CASE WHEN lag >= 2 THEN 1 END) AS late_files,
       MAX(lag) AS max_lag_days
FROM lags GROUP BY feed, month"""

INTRADAY_REVISIONS = f"""
WITH rows AS (
  SELECT {_FEED} AS feed, {_FIXED_CODE} AS state_code, {_DATE} AS date, source_seq,
         {_int('positive')} AS positive
  FROM snapshot_records WHERE ({_TYPE_REASON}) IS NULL AND state_code <> '00')
SELECT feed, state_code, date, COUNT(DISTINCT source_seq) AS files,
       MIN(positive) <> MAX(positive) AS changed
FROM rows GROUP BY feed, state_code, date HAVING COUNT(DISTINCT source_seq) >= 2"""

DISTINCT_NAMES_PER_FEED = f"""
SELECT {_FEED} AS feed, CAST(COUNT(DISTINCT state_name) AS DOUBLE) AS approx_names
FROM snapshot_records GROUP BY 1"""
