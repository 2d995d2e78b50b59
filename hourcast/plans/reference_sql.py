"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

Each constant computes one report over the landed tables, registered as
views under their own names (``incident_reports``, ``weather_daily``,
``predict_requests``, ``cell_versions``). The SQL is written independently
of the Spark plans, in the most direct form (join first and count after,
explicit thresholds instead of distance comparisons), so that comparing the
two checks the plans. DuckDB differences handled here: ``dayofweek`` counts
Sunday as 0, ``hour``/``year``/``month`` are BIGINT, and ``sum`` of BIGINT
is HUGEINT.
"""

from __future__ import annotations

_EVENT_TIME = (
    "CASE WHEN regexp_matches(crime_date, "
    "'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)$') "
    "THEN try_strptime(crime_date, '%m/%d/%Y %I:%M:%S %p') END")

_CLEAN = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

INCIDENTS_CTE = f"""incidents AS (
  SELECT case_number, {_EVENT_TIME} AS crime_ts, block, primary_type, arrest,
         district, ward, community_area, latitude, longitude, landed_at
  FROM incident_reports)"""

WEATHER_CTE = """weather AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(weather_date, '^\\s+|\\s+$', '', 'g'),
                                  '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime(regexp_replace(weather_date, '^\\s+|\\s+$', '', 'g'),
                                     '%Y-%m-%d') AS DATE) END AS weather_day,
         prcp, snow, snwd, tmax, tmin
  FROM weather_daily)"""

HOURLY_CTE = """hourly AS (
  SELECT CAST(i.crime_ts AS DATE) AS day, CAST(hour(i.crime_ts) AS INTEGER) AS hour,
         count(*) AS crime_count, w.tmax, w.tmin, w.prcp, w.snow, w.snwd
  FROM incidents i
  LEFT JOIN weather w ON CAST(i.crime_ts AS DATE) = w.weather_day
  GROUP BY 1, 2, w.tmax, w.tmin, w.prcp, w.snow, w.snwd)"""

FEATURED_CTE = """featured AS (
  SELECT *, CAST(dayofweek(day) + 1 AS INTEGER) AS day_of_week,
         CAST(month(day) AS INTEGER) AS month,
         CASE WHEN dayofweek(day) + 1 IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
  FROM hourly)"""

MODEL_ROWS_CTE = """model_rows AS (
  SELECT * FROM featured
  WHERE hour IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL
    AND tmax IS NOT NULL AND tmin IS NOT NULL AND prcp IS NOT NULL
    AND snow IS NOT NULL AND snwd IS NOT NULL
    AND NOT isnan(tmax) AND NOT isnan(tmin) AND NOT isnan(prcp)
    AND NOT isnan(snow) AND NOT isnan(snwd))"""

CURRENT_CTE = f"""current_records AS (
  SELECT {_CLEAN.format(c='case_number')} AS case_number,
         {_EVENT_TIME.replace('crime_date', 'r.crime_date')} AS crime_ts,
         block, primary_type, arrest, district, ward, community_area, latitude, longitude,
         landed_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY {_CLEAN.format(c='case_number')}
          ORDER BY landed_at DESC, crime_date DESC NULLS LAST, block DESC NULLS LAST,
                   primary_type DESC NULLS LAST, arrest DESC NULLS LAST, district DESC NULLS LAST,
                   ward DESC NULLS LAST, community_area DESC NULLS LAST, latitude DESC NULLS LAST,
                   longitude DESC NULLS LAST) AS rn
        FROM incident_reports) r
  WHERE rn = 1)"""

DAILY_CTE = """daily AS (
  SELECT d.day, d.incidents, coalesce(w.weather_rows, 0) AS weather_rows,
         CASE WHEN w.weather_rows = 1 THEN w.tmax END AS tmax,
         CASE WHEN w.weather_rows = 1 THEN w.tmin END AS tmin,
         CASE WHEN w.weather_rows = 1 THEN w.prcp END AS prcp,
         CASE WHEN w.weather_rows = 1 THEN w.snow END AS snow,
         CASE WHEN w.weather_rows = 1 THEN w.snwd END AS snwd
  FROM (SELECT CAST(crime_ts AS DATE) AS day, count(*) AS incidents
        FROM incidents WHERE crime_ts IS NOT NULL GROUP BY 1) d
  LEFT JOIN (SELECT weather_day, count(*) AS weather_rows,
                    min(tmax) AS tmax, min(tmin) AS tmin, min(prcp) AS prcp,
                    min(snow) AS snow, min(snwd) AS snwd
             FROM (SELECT DISTINCT * FROM weather WHERE weather_day IS NOT NULL) t
             GROUP BY weather_day) w
  ON d.day = w.weather_day)"""

CALENDAR_CTE = """calendar AS (
  SELECT CAST(range AS DATE) AS day
  FROM (SELECT min(CAST(crime_ts AS DATE)) AS lo, max(CAST(crime_ts AS DATE)) AS hi
        FROM incidents WHERE crime_ts IS NOT NULL) b,
       range(b.lo, b.hi + 1, INTERVAL 1 DAY))"""

_TMAX_BAND = """CASE WHEN {x} <= -5 THEN -10 WHEN {x} <= 5 THEN 0 WHEN {x} <= 15 THEN 10
            WHEN {x} <= 25 THEN 20 WHEN {x} <= 35 THEN 30 ELSE 40 END"""

REQUESTS_CTE = """requests AS (
  SELECT request_id, requested_at,
         TRY_CAST(regexp_extract(dow, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) AS dow_n,
         TRY_CAST(regexp_extract(hour, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) AS hour_n,
         TRY_CAST(regexp_extract(tmax, '^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1)
                  AS DOUBLE) AS tmax_n,
         CASE WHEN prcp IS NULL OR prcp = '' THEN 0.0 ELSE
           TRY_CAST(regexp_extract(prcp, '^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1)
                    AS DOUBLE) END AS prcp_n,
         CASE WHEN snow IS NULL OR snow = '' THEN 0.0 ELSE
           TRY_CAST(regexp_extract(snow, '^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1)
                    AS DOUBLE) END AS snow_n,
         CASE WHEN snwd IS NULL OR snwd = '' THEN 0.0 ELSE
           TRY_CAST(regexp_extract(snwd, '^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1)
                    AS DOUBLE) END AS snwd_n
  FROM (SELECT DISTINCT * FROM predict_requests) r)"""

NORMALIZED_CTE = f"""normalized AS (
  SELECT request_id, requested_at, dow_n, hour_n, tmax_n, prcp_n, snow_n, snwd_n, valid,
         CASE WHEN valid THEN {_TMAX_BAND.format(x='tmax_n')} END AS tmax_bin,
         CASE WHEN valid THEN CASE WHEN prcp_n <= 0 THEN 0 ELSE 5 END END AS prcp_bin,
         CASE WHEN valid THEN CASE WHEN snow_n <= 0 THEN 0 ELSE 5 END END AS snow_bin,
         CASE WHEN valid THEN CASE WHEN snwd_n <= 0 THEN 0 ELSE 10 END END AS snwd_bin
  FROM (SELECT *, (dow_n IS NOT NULL AND hour_n IS NOT NULL AND tmax_n IS NOT NULL
                   AND prcp_n IS NOT NULL AND snow_n IS NOT NULL AND snwd_n IS NOT NULL) AS valid
        FROM requests) q)"""

KEYED_CTE = """keyed AS (
  SELECT *, CASE WHEN valid THEN concat_ws('_', dow_n, hour_n, tmax_bin, prcp_bin, snow_bin, snwd_bin)
            END AS row_key
  FROM normalized)"""

STATE_CTE = """state AS (
  SELECT store_table, row_key, family, qualifier, value, version_ts, seq
  FROM (SELECT *, row_number() OVER (
          PARTITION BY store_table, row_key, family, qualifier
          ORDER BY version_ts DESC, seq DESC) AS rn
        FROM (SELECT DISTINCT * FROM cell_versions) d) w
  WHERE rn = 1 AND op = 'put')"""

ANSWERS_CTE = """answers AS (
  SELECT k.request_id, k.requested_at, k.row_key,
         CASE WHEN k.valid THEN s.value END AS predicted_crime_count,
         CASE WHEN NOT k.valid THEN 'invalid' WHEN s.row_key IS NOT NULL THEN 'ok'
              ELSE 'not_found' END AS status
  FROM keyed k
  LEFT JOIN (SELECT row_key, value FROM state
             WHERE store_table = 'predictor' AND family = 'pred' AND qualifier = 'y_hat') s
  ON k.row_key = s.row_key)"""

GRID_KEYS_CTE = """grid_keys AS (
  SELECT concat_ws('_', d, h, t, p, s, w) AS row_key
  FROM range(1, 8) a(d), range(0, 24) b(h), (VALUES (-10), (0), (10), (20), (30), (40)) c(t),
       (VALUES (0), (5)) e(p), (VALUES (0), (5)) f(s), (VALUES (0), (10)) g(w))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = (INCIDENTS_CTE, WEATHER_CTE)
_HOURLY = (*_BASE, HOURLY_CTE)
_FEATURED = (*_HOURLY, FEATURED_CTE)
_REQUESTS = (REQUESTS_CTE, NORMALIZED_CTE, KEYED_CTE)

INCIDENTS_SQL = _with(INCIDENTS_CTE) + "SELECT * FROM incidents"

WEATHER_SQL = _with(WEATHER_CTE) + "SELECT * FROM weather"

HOURLY_SQL = _with(*_HOURLY) + "SELECT * FROM hourly"

ENRICHED_INCIDENTS_SQL = _with(*_BASE) + """
SELECT i.*, w.prcp, w.snow, w.snwd, w.tmax, w.tmin
FROM incidents i LEFT JOIN weather w ON CAST(i.crime_ts AS DATE) = w.weather_day"""

QUARANTINED_INCIDENTS_SQL = f"""
SELECT case_number, crime_date, landed_at, reason FROM (
  SELECT case_number, crime_date, landed_at,
         CASE WHEN {_EVENT_TIME} IS NULL THEN 'unparseable_time'
              WHEN district IS NOT NULL AND (district < 1 OR district > 25) THEN 'bad_district'
              WHEN latitude = 0.0 AND longitude = 0.0 THEN 'zero_location' END AS reason
  FROM incident_reports) q
WHERE reason IS NOT NULL"""

CURRENT_RECORDS_SQL = _with(CURRENT_CTE) + "SELECT * FROM current_records"

HOURLY_COUNTS_SQL = _with(INCIDENTS_CTE) + """
SELECT CAST(crime_ts AS DATE) AS day, CAST(hour(crime_ts) AS INTEGER) AS hour, count(*) AS crime_count
FROM incidents WHERE crime_ts IS NOT NULL GROUP BY 1, 2"""

MEAN_INCIDENTS_BY_HOUR_SQL = _with(*_HOURLY) + """
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(p.avg_crime_count, 0.0) AS avg_crime_count
FROM range(0, 24) h(hour)
LEFT JOIN (SELECT hour, avg(crime_count) AS avg_crime_count FROM hourly
           WHERE hour IS NOT NULL GROUP BY hour) p ON h.hour = p.hour
ORDER BY 1"""

HOURLY_PROFILE_ZERO_FILLED_SQL = _with(INCIDENTS_CTE) + """
SELECT CAST(h.hour AS INTEGER) AS hour, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents,
       coalesce(c.n, 0) / (SELECT CAST(max(CAST(crime_ts AS DATE)) - min(CAST(crime_ts AS DATE)) + 1 AS DOUBLE)
                           FROM incidents WHERE crime_ts IS NOT NULL) AS mean_per_day
FROM range(0, 24) h(hour)
LEFT JOIN (SELECT hour(crime_ts) AS hour, count(*) AS n FROM incidents
           WHERE crime_ts IS NOT NULL GROUP BY 1) c ON h.hour = c.hour
ORDER BY 1"""

HOURLY_PROFILE_BY_WEEKDAY_SQL = _with(*_FEATURED) + """
SELECT CAST(d.dow AS INTEGER) AS day_of_week, CAST(h.hour AS INTEGER) AS hour,
       CAST(coalesce(p.rows, 0) AS BIGINT) AS rows,
       coalesce(p.avg_crime_count, 0.0) AS avg_crime_count
FROM range(1, 8) d(dow) CROSS JOIN range(0, 24) h(hour)
LEFT JOIN (SELECT day_of_week, hour, count(*) AS rows, avg(crime_count) AS avg_crime_count
           FROM featured WHERE day IS NOT NULL GROUP BY 1, 2) p
  ON d.dow = p.day_of_week AND h.hour = p.hour
ORDER BY 1, 2"""

WEEKEND_VS_WEEKDAY_HOURLY_SQL = _with(*_FEATURED) + """
SELECT is_weekend, hour, count(*) AS rows, avg(crime_count) AS avg_crime_count
FROM featured WHERE day IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2"""

YEARLY_HOURLY_PROFILE_SQL = _with(*_HOURLY) + """
SELECT CAST(year(day) AS INTEGER) AS year, hour, count(*) AS rows, avg(crime_count) AS avg_crime_count
FROM hourly WHERE day IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2"""

CALENDAR_FEATURES_SQL = _with(*_FEATURED) + "SELECT * FROM featured"

MODEL_FEATURES_SQL = _with(*_FEATURED, MODEL_ROWS_CTE) + """
SELECT day,
       [CAST(hour AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(month AS DOUBLE),
        CAST(is_weekend AS DOUBLE), tmax, tmin, prcp, snow, snwd] AS features,
       CAST(crime_count AS DOUBLE) AS label
FROM model_rows"""

BASELINE_MEAN_RMSE_SQL = _with(*_FEATURED, MODEL_ROWS_CTE) + """,
split AS (
  SELECT crime_count AS label,
         CAST(('0x' || substr(md5('42_' || strftime(day, '%Y-%m-%d') || '_' || CAST(hour AS VARCHAR)), 1, 8))
              AS BIGINT) % 100 < 80 AS is_train
  FROM model_rows),
m AS (SELECT avg(label) AS train_mean FROM split WHERE is_train)
SELECT (SELECT count(*) FROM split WHERE is_train) AS train_rows,
       (SELECT count(*) FROM split WHERE NOT is_train) AS test_rows,
       (SELECT train_mean FROM m) AS train_mean,
       (SELECT sqrt(avg(pow(label - (SELECT train_mean FROM m), 2))) FROM split WHERE NOT is_train)
         AS baseline_rmse"""

DAILY_INCIDENTS_WITH_WEATHER_SQL = _with(*_BASE, DAILY_CTE) + "SELECT * FROM daily"

TEMPERATURE_BAND_DAILY_RATE_SQL = _with(*_BASE, DAILY_CTE) + f"""
SELECT {_TMAX_BAND.format(x='tmax')} AS band, count(*) AS days,
       CAST(sum(incidents) AS BIGINT) AS incidents, sum(incidents) / count(*) AS mean_daily
FROM daily WHERE tmax IS NOT NULL GROUP BY 1"""

WET_VS_DRY_DAILY_RATE_SQL = _with(*_BASE, DAILY_CTE) + """
SELECT prcp > 0 AS wet, snow > 0 AS snowy, count(*) AS days,
       CAST(sum(incidents) AS BIGINT) AS incidents, sum(incidents) / count(*) AS mean_daily
FROM daily WHERE prcp IS NOT NULL AND snow IS NOT NULL GROUP BY 1, 2"""

TYPE_WEATHER_DAILY_RATE_SQL = _with(*_BASE, DAILY_CTE) + f""",
conditions AS (
  SELECT day, {_TMAX_BAND.format(x='tmax')} AS band, prcp > 0 AS wet
  FROM daily WHERE tmax IS NOT NULL AND prcp IS NOT NULL),
days AS (SELECT band, wet, count(*) AS days FROM conditions GROUP BY 1, 2)
SELECT {_CLEAN.format(c='i.primary_type')} AS primary_type, c.band, c.wet, d.days,
       count(*) AS incidents, count(*) / d.days AS mean_daily
FROM incidents i
JOIN conditions c ON CAST(i.crime_ts AS DATE) = c.day
JOIN days d ON d.band = c.band AND d.wet = c.wet
WHERE i.crime_ts IS NOT NULL
GROUP BY 1, 2, 3, 4"""

MONTHLY_INCIDENT_TREND_SQL = _with(INCIDENTS_CTE) + """,
m AS (SELECT CAST(year(crime_ts) AS INTEGER) AS year, CAST(month(crime_ts) AS INTEGER) AS month,
             count(*) AS incidents
      FROM incidents WHERE crime_ts IS NOT NULL GROUP BY 1, 2)
SELECT a.year, a.month, a.incidents, a.incidents / b.incidents - 1 AS yoy_change
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month"""

ROLLING_28DAY_INCIDENTS_SQL = _with(INCIDENTS_CTE, CALENDAR_CTE) + """,
d AS (SELECT CAST(crime_ts AS DATE) AS day, count(*) AS n FROM incidents
      WHERE crime_ts IS NOT NULL GROUP BY 1)
SELECT c.day, CAST(coalesce(d.n, 0) AS BIGINT) AS incidents,
       CAST(coalesce((SELECT sum(n) FROM d d2 WHERE d2.day BETWEEN c.day - 27 AND c.day), 0) AS BIGINT)
         AS sum_28,
       coalesce((SELECT sum(n) FROM d d2 WHERE d2.day BETWEEN c.day - 27 AND c.day), 0) / 28.0 AS mean_28
FROM calendar c LEFT JOIN d ON c.day = d.day"""

LATE_INCIDENT_REPORT_SQL = _with(INCIDENTS_CTE) + """
SELECT CAST(year(landed_at) AS INTEGER) AS year, CAST(month(landed_at) AS INTEGER) AS month,
       count(*) AS rows, count(*) FILTER (WHERE crime_ts IS NULL) AS unparsed,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(crime_ts) > 2592000000000) AS late_rows,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(crime_ts)) / 86400000000.0) AS INTEGER)
         AS max_delay_days
FROM incidents GROUP BY 1, 2"""

WEATHER_COVERAGE_GAPS_SQL = _with(*_BASE, CALENDAR_CTE) + """
SELECT c.day, CAST(count(i.crime_ts) AS BIGINT) AS incidents
FROM calendar c
LEFT JOIN incidents i ON CAST(i.crime_ts AS DATE) = c.day
WHERE c.day NOT IN (SELECT weather_day FROM weather WHERE weather_day IS NOT NULL)
GROUP BY c.day"""

WEATHER_DUPLICATE_DAYS_SQL = _with(WEATHER_CTE) + """
SELECT weather_day, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT prcp, snow, snwd, tmax, tmin FROM weather w2
                              WHERE w2.weather_day = w.weather_day)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT prcp, snow, snwd, tmax, tmin FROM weather w2
                              WHERE w2.weather_day = w.weather_day)) > 1 AS conflicting
FROM weather w WHERE weather_day IS NOT NULL GROUP BY weather_day HAVING count(*) > 1"""

TYPE_COUNTS_BY_HOUR_SQL = _with(INCIDENTS_CTE) + f"""
SELECT {_CLEAN.format(c='primary_type')} AS primary_type, CAST(hour(crime_ts) AS INTEGER) AS hour,
       count(*) AS incidents
FROM incidents WHERE crime_ts IS NOT NULL GROUP BY 1, 2"""

ARREST_RATE_BY_TYPE_YEAR_SQL = _with(CURRENT_CTE) + f"""
SELECT {_CLEAN.format(c='primary_type')} AS primary_type, CAST(year(crime_ts) AS INTEGER) AS year,
       count(*) AS incidents, count(arrest) AS known, count(*) FILTER (WHERE arrest) AS arrests,
       CASE WHEN count(arrest) > 0 THEN (count(*) FILTER (WHERE arrest)) / count(arrest) END
         AS arrest_rate
FROM current_records WHERE crime_ts IS NOT NULL GROUP BY 1, 2"""

DISTRICT_HOURLY_COUNTS_SQL = _with(INCIDENTS_CTE) + """
SELECT district, CAST(hour(crime_ts) AS INTEGER) AS hour, count(*) AS incidents
FROM incidents WHERE crime_ts IS NOT NULL GROUP BY 1, 2"""

TOP_BLOCKS_BY_YEAR_SQL = _with(INCIDENTS_CTE) + f"""
SELECT year, CAST(rank AS INTEGER) AS rank, block, incidents FROM (
  SELECT year, block, incidents,
         row_number() OVER (PARTITION BY year ORDER BY incidents DESC, block ASC) AS rank
  FROM (SELECT CAST(year(crime_ts) AS INTEGER) AS year, {_CLEAN.format(c='block')} AS block,
               count(*) AS incidents
        FROM incidents WHERE crime_ts IS NOT NULL AND block IS NOT NULL GROUP BY 1, 2) c) r
WHERE rank <= 10"""

GEO_CELL_COUNTS_SQL = _with(INCIDENTS_CTE) + """
SELECT CAST(floor(latitude * 100) AS INTEGER) AS cell_lat,
       CAST(floor(longitude * 100) AS INTEGER) AS cell_lon,
       count(*) AS incidents, count(*) FILTER (WHERE arrest) AS arrests
FROM incidents
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
GROUP BY 1, 2"""

COMMUNITY_AREA_MONTHLY_COUNTS_SQL = _with(CURRENT_CTE) + """
SELECT community_area, CAST(year(crime_ts) AS INTEGER) AS year, CAST(month(crime_ts) AS INTEGER) AS month,
       count(*) AS incidents
FROM current_records WHERE crime_ts IS NOT NULL GROUP BY 1, 2, 3"""

CASE_CORRECTION_SUMMARY_SQL = f"""
WITH keyed AS (
  SELECT {_CLEAN.format(c='case_number')} AS case_number, crime_date, block, primary_type, arrest,
         district, ward, community_area, latitude, longitude, landed_at
  FROM incident_reports)
SELECT k.case_number, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM keyed k2 WHERE k2.case_number = k.case_number))
         AS distinct_records,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM keyed k GROUP BY k.case_number HAVING count(*) > 1"""

INCIDENTS_BY_WEATHER_SCENARIO_SQL = _with(*_FEATURED, MODEL_ROWS_CTE) + f"""
SELECT concat_ws('_', day_of_week, hour, {_TMAX_BAND.format(x='tmax')},
                 CASE WHEN prcp > 0 THEN 5 ELSE 0 END, CASE WHEN snow > 0 THEN 5 ELSE 0 END,
                 CASE WHEN snwd > 0 THEN 10 ELSE 0 END) AS row_key,
       count(*) AS rows, avg(crime_count) AS mean_count
FROM model_rows GROUP BY 1"""

PREDICTION_VS_OBSERVED_SQL = _with(*_FEATURED, MODEL_ROWS_CTE, STATE_CTE) + f""",
observed AS (
  SELECT concat_ws('_', day_of_week, hour, {_TMAX_BAND.format(x='tmax')},
                   CASE WHEN prcp > 0 THEN 5 ELSE 0 END, CASE WHEN snow > 0 THEN 5 ELSE 0 END,
                   CASE WHEN snwd > 0 THEN 10 ELSE 0 END) AS row_key,
         count(*) AS rows, avg(crime_count) AS mean_count
  FROM model_rows GROUP BY 1)
SELECT o.row_key, o.rows, o.mean_count, s.value AS y_hat, s.value - o.mean_count AS error
FROM observed o JOIN state s ON s.row_key = o.row_key
WHERE s.store_table = 'predictor' AND s.family = 'pred' AND s.qualifier = 'y_hat'"""

LATEST_CELL_STATE_SQL = _with(STATE_CTE) + "SELECT * FROM state"

CELL_STATE_AS_OF_SQL = """
SELECT store_table, row_key, family, qualifier, value, version_ts, seq
FROM (SELECT *, row_number() OVER (
        PARTITION BY store_table, row_key, family, qualifier
        ORDER BY version_ts DESC, seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM cell_versions
            WHERE version_ts < TIMESTAMP '2025-07-01 00:00:00') d) w
WHERE rn = 1 AND op = 'put'"""

CELL_VERSION_HISTORY_SQL = """
SELECT store_table, row_key, family, qualifier, CAST(rn AS INTEGER) AS version_rank, op,
       CASE WHEN op = 'put' THEN value END AS value, version_ts, seq
FROM (SELECT *, row_number() OVER (
        PARTITION BY store_table, row_key, family, qualifier
        ORDER BY version_ts DESC, seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM cell_versions) d) w
WHERE rn <= 3"""

ANSWER_HOURLY_PROFILE_SQL = _with(STATE_CTE) + """
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(s.value, 0.0) AS count
FROM range(0, 24) h(hour)
LEFT JOIN (SELECT qualifier, value FROM state
           WHERE store_table = 'profile' AND row_key = 'ALL' AND family = 'count') s
  ON s.qualifier = CAST(h.hour AS VARCHAR)
ORDER BY 1"""

ANSWER_FEATURE_IMPORTANCE_SQL = _with(STATE_CTE) + """
SELECT qualifier AS feature, value AS importance,
       CAST(row_number() OVER (ORDER BY value DESC, qualifier ASC) AS INTEGER) AS rank
FROM state WHERE store_table = 'importance' AND row_key = 'model_v1' AND family = 'imp'
ORDER BY rank"""

NORMALIZED_REQUESTS_SQL = _with(*_REQUESTS) + """
SELECT request_id, dow_n, hour_n, tmax_n, prcp_n, snow_n, snwd_n, valid,
       tmax_bin, prcp_bin, snow_bin, snwd_bin, row_key
FROM keyed"""

ANSWERED_REQUESTS_SQL = _with(*_REQUESTS, STATE_CTE, ANSWERS_CTE) + """
SELECT request_id, row_key, predicted_crime_count, status FROM answers"""

REQUEST_STATUS_DAILY_SQL = _with(*_REQUESTS, STATE_CTE, ANSWERS_CTE) + """
SELECT CAST(requested_at AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'not_found') AS not_found,
       count(*) FILTER (WHERE status = 'invalid') AS invalid,
       (count(*) FILTER (WHERE status = 'ok')) / count(*) AS ok_share
FROM answers GROUP BY 1"""

POPULAR_SCENARIOS_SQL = _with(*_REQUESTS, STATE_CTE, ANSWERS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, row_key ASC) AS INTEGER) AS rank,
       row_key, requests, found
FROM (SELECT row_key, count(*) AS requests, bool_or(status = 'ok') AS found
      FROM answers WHERE row_key IS NOT NULL GROUP BY row_key) k
ORDER BY requests DESC, row_key ASC
LIMIT 20"""

SNAP_TO_GRID_LAW_CHECK_SQL = _with(*_REQUESTS, GRID_KEYS_CTE) + """
SELECT request_id, row_key FROM keyed
WHERE valid AND dow_n BETWEEN 1 AND 7 AND hour_n BETWEEN 0 AND 23
  AND row_key NOT IN (SELECT row_key FROM grid_keys)"""

LOOKUP_STORE_ROWS_SQL = _with(*_REQUESTS, STATE_CTE) + """
SELECT row_key, family, qualifier, value FROM state
WHERE store_table = 'predictor'
  AND row_key IN (SELECT row_key FROM keyed WHERE row_key IS NOT NULL)"""

CHECK_PREDICTOR_COVERAGE_SQL = _with(STATE_CTE, GRID_KEYS_CTE) + """,
live AS (
  SELECT row_key, count(*) AS live_cells,
         bool_or(family = 'pred' AND qualifier = 'y_hat') AS has_y_hat
  FROM state WHERE store_table = 'predictor' GROUP BY row_key)
SELECT g.row_key, 'missing' AS status, CAST(0 AS BIGINT) AS live_cells
FROM grid_keys g WHERE g.row_key NOT IN (SELECT row_key FROM live)
UNION ALL
SELECT l.row_key, 'off_grid', l.live_cells FROM live l
WHERE l.row_key NOT IN (SELECT row_key FROM grid_keys)
UNION ALL
SELECT l.row_key, 'no_y_hat', l.live_cells FROM live l
WHERE l.row_key IN (SELECT row_key FROM grid_keys) AND NOT l.has_y_hat"""

STREAMED_ANSWERS_SQL = _with(*_REQUESTS) + """,
writes AS (SELECT DISTINCT * FROM cell_versions
           WHERE store_table = 'predictor' AND family = 'pred' AND qualifier = 'y_hat'),
ranked AS (
  SELECT k.request_id, w.op, w.value,
         row_number() OVER (PARTITION BY k.request_id ORDER BY w.version_ts DESC, w.seq DESC) AS rn
  FROM keyed k JOIN writes w ON w.row_key = k.row_key AND w.version_ts <= k.requested_at)
SELECT k.request_id, k.requested_at, k.row_key,
       CASE WHEN k.valid AND r.op = 'put' THEN r.value END AS predicted_crime_count,
       CASE WHEN NOT k.valid THEN 'invalid' WHEN r.op = 'put' THEN 'ok' ELSE 'not_found' END AS status
FROM keyed k LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON r.request_id = k.request_id"""

REQUEST_STATUS_HOURLY_SQL = _with(*_REQUESTS, STATE_CTE, ANSWERS_CTE) + """
SELECT date_trunc('hour', requested_at) AS window_start, status, count(*) AS requests
FROM answers GROUP BY 1, 2"""

PUBLISHED_PROFILE_CELLS_SQL = _with(*_HOURLY) + """
SELECT 'ALL' AS row_key, 'count' AS family, CAST(hour AS VARCHAR) AS qualifier,
       avg(crime_count) AS value
FROM hourly WHERE hour IS NOT NULL GROUP BY hour"""
