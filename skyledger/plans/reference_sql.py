"""Reference SQL of the daily, monthly, anomaly and similarity-gate jobs, for checking.

Each constant states in plain SQL (DuckDB dialect, tables registered as views under
their names) what one job of ``climate.py`` or ``search.py`` returns. The statements are
written independently of the DataFrame code: grouped aggregates, ``quantile_cont`` for
exact interpolated quantiles, ``FILTER`` clauses for conditional counts. Column lists
that repeat per measure or feature are spelled out from the schema lists.
"""

from __future__ import annotations

from skyledger.schema import CORE_FEATURES, MEASURES, SIMILARITY_VARIABLES, SPREAD_MEASURES

_K = "station_name, year, month"

MONTHLY_ROW_COUNTS_SQL = f"SELECT {_K}, count(*) AS n_days_rows FROM daily_obs GROUP BY {_K}"

MONTHLY_PRECIPITATION_SQL = f"""
SELECT {_K},
       coalesce(sum(precipitation), 0.0) AS precipitation_sum,
       max(precipitation) AS precipitation_max,
       avg(precipitation) AS precipitation_mean
FROM daily_obs GROUP BY {_K}
"""

MONTHLY_MEASURE_STATS_SQL = (
    f"SELECT {_K}, "
    + ", ".join(
        f"avg({m}) AS {m}_mean, min({m}) AS {m}_min, max({m}) AS {m}_max, stddev_samp({m}) AS {m}_std"
        for m in SPREAD_MEASURES
    )
    + f" FROM daily_obs GROUP BY {_K}"
)

MONTHLY_WIND_DIRECTION_MEDIAN_SQL = f"""
SELECT {_K}, quantile_cont(wind_direction_max, 0.5) AS wind_direction_max_median
FROM daily_obs GROUP BY {_K}
"""

MONTHLY_VALID_DAYS_SQL = (
    f"SELECT {_K}, " + ", ".join(f"count({m}) AS {m}_n_valid_days" for m in MEASURES)
    + f" FROM daily_obs GROUP BY {_K}"
)

MONTHLY_RAINY_DAYS_SQL = f"""
SELECT {_K}, count(*) FILTER (WHERE precipitation > 0) AS precipitation_rainy_days
FROM daily_obs GROUP BY {_K}
"""

MONTHLY_COVERAGE_SQL = (
    f"SELECT {_K}, " + ", ".join(f"count({m}) / count(*) AS {m}_coverage" for m in MEASURES)
    + f" FROM daily_obs GROUP BY {_K}"
)

DAILY_INVARIANT_CHECKS_SQL = """
SELECT 'date_not_null' AS "check", count(*) FILTER (WHERE date IS NULL) AS violations FROM daily_obs
UNION ALL
SELECT 'station_not_null', count(*) FILTER (WHERE station_name IS NULL) FROM daily_obs
UNION ALL
SELECT 'year_from_1900', count(*) FILTER (WHERE year IS NULL OR year < 1900) FROM daily_obs
"""

MISSINGNESS_BY_STATION_YEAR_SQL = " UNION ALL ".join(
    f"""SELECT station_name, year, '{m}' AS measure, count(*) AS n_rows,
               count(*) FILTER (WHERE {m} IS NULL) AS n_missing,
               100.0 * count(*) FILTER (WHERE {m} IS NULL) / count(*) AS missing_pct
        FROM daily_obs GROUP BY station_name, year"""
    for m in MEASURES
)

CALENDAR_COVERAGE_SQL = """
WITH days AS (SELECT DISTINCT station_name, date FROM daily_obs),
steps AS (
  SELECT station_name, date,
         date - lag(date) OVER (PARTITION BY station_name ORDER BY date) AS step
  FROM days)
SELECT station_name, min(date) AS first_date, max(date) AS last_date,
       count(*) AS distinct_days,
       (max(date) - min(date) + 1) AS span_days,
       (max(date) - min(date) + 1) - count(*) AS missing_days,
       coalesce(max(step - 1), 0) AS longest_missing_run
FROM steps GROUP BY station_name
"""

_ALL_NULL = " AND ".join(f"{m} IS NULL" for m in MEASURES)
_NULL_CELLS = " + ".join(f"CAST({m} IS NULL AS INTEGER)" for m in MEASURES)
_MEASURE_LIST = ", ".join(MEASURES)

STATION_QUALITY_SCORECARD_SQL = f"""
WITH per_day AS (
  SELECT station_name, date, count(*) AS n,
         count(DISTINCT ({_MEASURE_LIST})) AS versions
  FROM daily_obs GROUP BY station_name, date)
SELECT d.station_name,
       count(*) AS n_rows,
       count(DISTINCT d.date) AS distinct_days,
       count(*) - count(DISTINCT d.date) AS duplicate_rows,
       (SELECT count(*) FROM per_day p WHERE p.station_name = d.station_name AND p.versions > 1) AS conflicting_days,
       min(d.date) AS first_date, max(d.date) AS last_date,
       (max(d.date) - min(d.date) + 1) - count(DISTINCT d.date) AS missing_days,
       count(*) FILTER (WHERE {_ALL_NULL}) AS empty_rows,
       100.0 * sum({_NULL_CELLS}) / ({len(MEASURES)} * count(*)) AS null_cell_pct
FROM daily_obs d GROUP BY d.station_name
"""

# Anomaly reports over month_summaries, with the default gate and scoring constants.
_FEATURES = [f for f, _ in CORE_FEATURES]
_PRESENT = " + ".join(f"CAST({f} IS NOT NULL AS INTEGER)" for f in _FEATURES)
_COV_SUM = " + ".join(f"coalesce({c}, 0.0)" for _, c in CORE_FEATURES)
_COV_N = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for _, c in CORE_FEATURES)


def _gated_from(source: str) -> str:
    return f"""
gated AS (
  SELECT *,
         CASE WHEN NOT coalesce(n_days_rows >= 28, false) THEN 'LOW_DAYS'
              WHEN NOT coalesce(n_features_present >= 6, false) THEN 'FEW_FEATURES'
              WHEN NOT coalesce(mean_coverage_core >= 0.70, false) THEN 'LOW_COVERAGE'
              ELSE 'OK' END AS gate_reason
  FROM (SELECT *, ({_PRESENT}) AS n_features_present,
               ({_COV_SUM}) / nullif(({_COV_N}), 0) AS mean_coverage_core
        FROM {source}))
"""


_GATED = _gated_from("month_summaries")

# The monthly columns the anomaly scoring reads, computed from daily rows.
_MONTHLY_FROM_DAILY = f"""
monthly_from_daily AS (
  SELECT {_K}, count(*) AS n_days_rows,
         coalesce(sum(precipitation), 0.0) AS precipitation_sum,
         count(*) FILTER (WHERE precipitation > 0) AS precipitation_rainy_days,
         avg(temperature_min) AS temperature_min_mean, avg(temperature_mean) AS temperature_mean_mean,
         avg(temperature_max) AS temperature_max_mean, avg(humidity_mean) AS humidity_mean_mean,
         avg(wind_speed_mean) AS wind_speed_mean_mean, avg(solar_radiation) AS solar_radiation_mean,
         avg(pressure_mean) AS pressure_mean_mean,
         {", ".join(f"count({c[:-len('_coverage')]}) / count(*) AS {c}" for c in sorted({c for _, c in CORE_FEATURES}))}
  FROM daily_obs GROUP BY {_K})
"""

FEATURE_AVAILABILITY_SQL = f"""
WITH {_GATED}
SELECT {_K}, n_features_present, mean_coverage_core FROM gated
"""

GATE_MONTHS_SQL = f"""
WITH {_GATED}
SELECT {_K}, n_days_rows, n_features_present, mean_coverage_core,
       gate_reason = 'OK' AS is_evaluable, gate_reason
FROM gated
"""

GATE_SUMMARY_SQL = f"""
WITH {_GATED}
SELECT gate_reason, count(*) AS n_months FROM gated GROUP BY gate_reason
"""

_LONG = " UNION ALL ".join(
    f"SELECT {_K}, '{f}' AS feature, {i} AS ord, CAST({f} AS DOUBLE) AS value FROM gated WHERE gate_reason = 'OK'"
    for i, f in enumerate(_FEATURES)
)


def _scoring(by: tuple[str, ...], gated: str = _GATED) -> str:
    """CTEs from the gate to scores and thresholds, with baselines per ``by``."""
    keys = ", ".join(by)
    on = " AND ".join(f"l.{k} = m.{k}" for k in by)
    on_b = " AND ".join(f"l.{k} = b.{k}" for k in by)
    on_t = " AND ".join(f"s.{k} = t.{k}" for k in by)
    return f"""
{gated},
long AS ({_LONG}),
med AS (SELECT {keys}, feature, quantile_cont(value, 0.5) AS median
        FROM long GROUP BY {keys}, feature),
base AS (
  SELECT {", ".join(f"m.{k}" for k in by)}, m.feature, m.median,
         nullif(1.4826 * quantile_cont(abs(l.value - m.median), 0.5), 0) AS mad
  FROM med m JOIN long l ON {on} AND l.feature = m.feature
  GROUP BY {", ".join(f"m.{k}" for k in by)}, m.feature, m.median),
z AS (
  SELECT l.*, (l.value - b.median) / b.mad AS z
  FROM long l JOIN base b ON {on_b} AND l.feature = b.feature),
scores AS (
  SELECT {_K}, count(z) AS n_features_used,
         avg(abs(CASE WHEN z IS NOT NULL THEN greatest(-10.0, least(10.0, z)) END)) AS anomaly_score
  FROM z GROUP BY {_K}),
thresholds AS (
  SELECT {keys}, quantile_cont(anomaly_score, 0.99) AS threshold_p99
  FROM scores GROUP BY {keys}),
flags AS (
  SELECT s.*, t.threshold_p99, coalesce(round(s.anomaly_score, 9) >= round(t.threshold_p99, 9), false) AS is_anomaly
  FROM scores s JOIN thresholds t ON {on_t}),
top AS (
  SELECT {_K}, feature, ord, value AS raw, greatest(-10.0, least(10.0, z)) AS zc,
         row_number() OVER (PARTITION BY {_K} ORDER BY round(abs(greatest(-10.0, least(10.0, z))), 9) DESC, ord) AS rank
  FROM z WHERE z IS NOT NULL),
top_json AS (
  SELECT {_K}, '[' || string_agg('["' || feature || '",' || CAST(abs(zc) AS VARCHAR) || ',' || CAST(zc AS VARCHAR)
                                 || ',' || CAST(raw AS VARCHAR) || ']', ',' ORDER BY rank) || ']' AS top_features
  FROM top WHERE rank <= 5 GROUP BY {_K}),
anomalies AS (
  SELECT f.station_name, f.year, f.month, f.anomaly_score, f.threshold_p99, f.is_anomaly,
         g.n_days_rows, g.n_features_present, f.n_features_used, g.mean_coverage_core,
         g.gate_reason, coalesce(j.top_features, '[]') AS top_features
  FROM flags f
  JOIN gated g USING (station_name, year, month)
  LEFT JOIN top_json j USING (station_name, year, month))
"""


_BASELINE = _scoring(("station_name",))

ROBUST_STATION_BASELINE_SQL = f"WITH {_BASELINE} SELECT station_name, feature, median, mad FROM base"

ANOMALY_SCORES_SQL = f"WITH {_BASELINE} SELECT {_K}, n_features_used, anomaly_score FROM scores"

STATION_SCORE_THRESHOLDS_SQL = f"WITH {_BASELINE} SELECT station_name, threshold_p99 FROM thresholds"

FLAG_ANOMALOUS_MONTHS_SQL = f"""
WITH {_BASELINE}
SELECT s.station_name, s.year, s.month, s.anomaly_score, t.threshold_p99,
       coalesce(round(s.anomaly_score, 9) >= round(t.threshold_p99, 9), false) AS is_anomaly
FROM scores s JOIN thresholds t USING (station_name)
"""

ANOMALY_RATES_SQL = f"""
WITH {_BASELINE}
SELECT station_name, count(*) AS n_months, count(*) FILTER (WHERE is_anomaly) AS n_flagged,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS pct_flagged
FROM flags GROUP BY ROLLUP (station_name)
"""

TOP_ANOMALY_FEATURES_SQL = f"""
WITH {_BASELINE},
clipped AS (SELECT {_K}, feature, ord, value,
                   CASE WHEN z IS NOT NULL THEN greatest(-10.0, least(10.0, z)) END AS zc FROM z),
ranked AS (
  SELECT {_K},
         list(struct_pack(feature := feature, abs_z := abs(zc), z := zc, raw := value)
              ORDER BY round(abs(zc), 9) DESC NULLS LAST, ord) AS all_features
  FROM clipped GROUP BY {_K})
SELECT {_K}, list_slice(list_filter(all_features, lambda f: f.z IS NOT NULL), 1, 5) AS top_features
FROM ranked
"""

_DESCRIBED = ", ".join(f"('{f}_z')" for f in _FEATURES) + ", ('anomaly_score')"

DESCRIBE_ANOMALY_SCORES_SQL = f"""
WITH {_BASELINE},
vals AS (SELECT feature || '_z' AS name, z AS value FROM z
         UNION ALL SELECT 'anomaly_score', anomaly_score FROM scores),
names AS (SELECT * FROM (VALUES {_DESCRIBED}) t(name))
SELECT n.name AS "column", count(v.value) AS n, avg(v.value) AS mean, stddev_samp(v.value) AS std,
       min(v.value) AS min, quantile_cont(v.value, 0.25) AS p25, quantile_cont(v.value, 0.5) AS p50,
       quantile_cont(v.value, 0.75) AS p75, max(v.value) AS max
FROM names n LEFT JOIN vals v ON v.name = n.name
GROUP BY n.name
"""

BUILD_ANOMALY_TABLE_SQL = f"WITH {_BASELINE} SELECT * FROM anomalies"

SEASONAL_ANOMALY_TABLE_SQL = f"WITH {_scoring(('station_name', 'month'))} SELECT * FROM anomalies"

FLAGGED_ANOMALIES_SQL = f"""
WITH {_BASELINE}
SELECT station_name, year, month, anomaly_score, threshold_p99, is_anomaly, n_features_used,
       mean_coverage_core, top_features
FROM anomalies WHERE is_anomaly
"""

DAILY_TO_ANOMALIES_SQL = (
    f"WITH {_MONTHLY_FROM_DAILY}, {_scoring(('station_name',), _gated_from('monthly_from_daily'))} "
    "SELECT * FROM anomalies"
)

FLAGGED_MONTH_EXPLANATIONS_SQL = f"""
WITH {_BASELINE}
SELECT f.station_name, f.year, f.month, f.anomaly_score, f.threshold_p99, t.rank,
       t.feature, abs(t.zc) AS abs_z, t.zc AS z, t.raw
FROM flags f JOIN top t USING (station_name, year, month)
WHERE f.is_anomaly AND t.rank <= 5
"""

SEASONAL_PROFILE_SQL = f"""
WITH {_GATED}
SELECT station_name, CAST(floor(year / 10) * 10 AS BIGINT) AS decade, month,
       count(temperature_mean_mean) AS n_months,
       avg(temperature_mean_mean) AS mean,
       stddev_samp(temperature_mean_mean) AS std
FROM gated WHERE gate_reason = 'OK'
GROUP BY station_name, decade, month
"""

LONG_TERM_TREND_SQL = f"""
WITH {_GATED},
rows AS (SELECT station_name, month, CAST(year AS DOUBLE) AS x, temperature_mean_mean AS y
         FROM gated WHERE gate_reason = 'OK' AND temperature_mean_mean IS NOT NULL)
SELECT station_name, month, count(*) AS n_years,
       CASE WHEN var_pop(x) > 0 THEN 10 * covar_pop(x, y) / var_pop(x) END AS slope_per_decade,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM rows GROUP BY station_name, month
"""

_MONTH_COUNTS = (
    f"SELECT {_K}, "
    + " AND ".join(f"count({m}) >= 20" for m in MEASURES) + " AS enough_days, "
    + " AND ".join(f"count({m}) / count(*) >= 0.80" for m in MEASURES) + " AS covered "
    + f"FROM daily_obs GROUP BY {_K}"
)

FEASIBLE_TARGETS_SQL = f"""
WITH months AS ({_MONTH_COUNTS}),
stations AS (SELECT DISTINCT station_name FROM daily_obs)
SELECT t.target_id, t.station_name, t.year, t.month,
       CASE WHEN s.station_name IS NULL THEN 'no_station'
            WHEN t.month IS NULL OR m.station_name IS NULL THEN 'no_month'
            WHEN NOT m.enough_days THEN 'few_valid_days'
            ELSE 'ok' END = 'ok' AS feasible,
       CASE WHEN s.station_name IS NULL THEN 'no_station'
            WHEN t.month IS NULL OR m.station_name IS NULL THEN 'no_month'
            WHEN NOT m.enough_days THEN 'few_valid_days'
            ELSE 'ok' END AS reason
FROM target_months t
LEFT JOIN stations s ON s.station_name = t.station_name
LEFT JOIN months m ON m.station_name = t.station_name AND m.year = t.year AND m.month = t.month
"""

CANDIDATE_MONTHS_SQL = f"""
WITH months AS ({_MONTH_COUNTS})
SELECT t.target_id, c.year AS candidate_year, c.month AS candidate_month
FROM target_months t
JOIN months m ON m.station_name = t.station_name AND m.year = t.year AND m.month = t.month AND m.enough_days
JOIN months c ON c.station_name = t.station_name AND c.covered
WHERE NOT (c.year = t.year AND c.month = t.month)
"""


ANNUAL_CLIMATE_INDICES_SQL = """
WITH days AS (
    SELECT station_name, date, year(date) AS year, max(temperature_min) AS lo, max(temperature_max) AS hi,
           max(precipitation) AS rain
    FROM daily_obs GROUP BY station_name, date
), fives AS (
    SELECT a.station_name, a.year, max(a.rain + b.rain + c.rain + d.rain + e.rain) AS five
    FROM days a JOIN days b ON b.station_name = a.station_name AND b.year = a.year AND b.date = a.date + 1
    JOIN days c ON c.station_name = a.station_name AND c.year = a.year AND c.date = a.date + 2
    JOIN days d ON d.station_name = a.station_name AND d.year = a.year AND d.date = a.date + 3
    JOIN days e ON e.station_name = a.station_name AND e.year = a.year AND e.date = a.date + 4
    GROUP BY a.station_name, a.year
), spells AS (
    SELECT station_name, year, wet, count(*) AS n FROM (
        SELECT station_name, year, rain >= 1 AS wet,
               date - CAST(row_number() OVER (PARTITION BY station_name, year, rain >= 1 ORDER BY date) AS INTEGER) AS run
        FROM days WHERE rain IS NOT NULL
    ) GROUP BY station_name, year, wet, run
), longest AS (
    SELECT station_name, year, max(n) FILTER (WHERE NOT wet) AS dry, max(n) FILTER (WHERE wet) AS wet
    FROM spells GROUP BY station_name, year
)
SELECT station_name, year, count(*) AS n_days,
       count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL) AS n_temperature_days, count(rain) AS n_rain_days,
       count(*) FILTER (WHERE lo < 0) AS frost_days, count(*) FILTER (WHERE hi < 0) AS ice_days,
       count(*) FILTER (WHERE hi > 25) AS summer_days, count(*) FILTER (WHERE lo > 20) AS tropical_nights,
       count(*) FILTER (WHERE rain >= 20) AS heavy_rain_days, max(rain) AS max_1day_rain,
       any_value(five) AS max_5day_rain, coalesce(any_value(dry), 0) AS longest_dry_spell,
       coalesce(any_value(longest.wet), 0) AS longest_wet_spell
FROM days LEFT JOIN fives USING (station_name, year) LEFT JOIN longest USING (station_name, year)
GROUP BY station_name, year
"""

STUCK_SENSOR_RUNS_SQL = (
    "WITH readings AS ("
    + " UNION ALL ".join(
        f"SELECT station_name, date, '{m}' AS measure, CAST(any_value({m}) AS DOUBLE) AS value FROM daily_obs "
        f"GROUP BY station_name, date HAVING count(DISTINCT {m}) = 1"
        for m in MEASURES if m != "precipitation"
    )
    + """), changes AS (
    SELECT *, coalesce(lag(value) OVER w = value AND lag(date) OVER w = date - 1, false) AS goes_on
    FROM readings WINDOW w AS (PARTITION BY station_name, measure ORDER BY date)
), runs AS (
    SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY station_name, measure ORDER BY date) AS run
    FROM changes
)
SELECT station_name, measure, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, any_value(value) AS value
FROM runs GROUP BY station_name, measure, run HAVING count(*) >= 5
"""
)

TEMPERATURE_SPELLS_SQL = """
WITH days AS (
    SELECT station_name, date, 'warm' AS kind, max(temperature_max) AS value FROM daily_obs GROUP BY station_name, date
    UNION ALL
    SELECT station_name, date, 'cold', min(temperature_min) FROM daily_obs GROUP BY station_name, date
), numbered AS (
    SELECT *, dayofyear(make_date(2023, month(date), CASE WHEN month(date) = 2 THEN least(day(date), 28) ELSE day(date) END)) AS n
    FROM days WHERE value IS NOT NULL
), shares AS (
    SELECT a.station_name, a.kind, a.date, any_value(a.value) AS value, count(*) AS among,
           count(*) FILTER (WHERE CASE a.kind WHEN 'warm' THEN b.value < a.value ELSE b.value > a.value END) AS milder
    FROM numbered a JOIN numbered b ON a.station_name = b.station_name AND a.kind = b.kind
     AND least(abs(a.n - b.n), 365 - abs(a.n - b.n)) <= 15
    GROUP BY a.station_name, a.kind, a.date
), runs AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY station_name, kind ORDER BY date) AS INTEGER) AS run
    FROM shares WHERE 10 * milder >= 9 * among
)
SELECT station_name, kind, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
       CASE kind WHEN 'warm' THEN max(value) ELSE min(value) END AS extreme_value
FROM runs GROUP BY station_name, kind, run HAVING count(*) >= 3
"""

SEARCHABLE_MONTHS_SQL = f"""
WITH months AS (
    SELECT {_K}, {" AND ".join(f"count({m}) >= 20" for m in MEASURES)} AS target,
           {" AND ".join(f"count({m}) / count(*) >= 0.8" for m in MEASURES)}
           AND ({" OR ".join(f"count({v}) >= 10" for v in SIMILARITY_VARIABLES)}) AS candidate
    FROM daily_obs GROUP BY {_K}
), counted AS (
    SELECT {_K}, (SELECT count(*) FROM months o WHERE o.candidate AND o.station_name = m.station_name
                  AND (o.year <> m.year OR o.month <> m.month)) AS n_candidates
    FROM months m WHERE target
)
SELECT *, row_number() OVER (ORDER BY n_candidates DESC, year DESC, month DESC, station_name) = 1 AS is_default FROM counted
"""


REGIONAL_CLIMATE_SERIES_SQL = f"""
WITH {_GATED},
normals AS (SELECT station_name, month, avg(temperature_mean_mean) AS normal FROM gated
            WHERE gate_reason = 'OK' AND year BETWEEN 1991 AND 2020
            GROUP BY station_name, month HAVING count(temperature_mean_mean) >= 10)
SELECT year, month, count(*) AS n_stations, avg(temperature_mean_mean - normal) AS mean_departure,
       min(temperature_mean_mean - normal) AS lowest_departure, max(temperature_mean_mean - normal) AS highest_departure
FROM gated JOIN normals USING (station_name, month)
WHERE gate_reason = 'OK' AND temperature_mean_mean IS NOT NULL GROUP BY year, month
"""

# Query name -> reference SQL, for the checks that compare the Spark jobs with it.
REFERENCE_SQL = {
    "monthly_row_counts": MONTHLY_ROW_COUNTS_SQL,
    "monthly_precipitation": MONTHLY_PRECIPITATION_SQL,
    "monthly_measure_stats": MONTHLY_MEASURE_STATS_SQL,
    "monthly_wind_direction_median": MONTHLY_WIND_DIRECTION_MEDIAN_SQL,
    "monthly_valid_days": MONTHLY_VALID_DAYS_SQL,
    "monthly_rainy_days": MONTHLY_RAINY_DAYS_SQL,
    "monthly_coverage": MONTHLY_COVERAGE_SQL,
    "daily_invariant_checks": DAILY_INVARIANT_CHECKS_SQL,
    "missingness_by_station_year": MISSINGNESS_BY_STATION_YEAR_SQL,
    "calendar_coverage": CALENDAR_COVERAGE_SQL,
    "station_quality_scorecard": STATION_QUALITY_SCORECARD_SQL,
    "feature_availability": FEATURE_AVAILABILITY_SQL,
    "gate_months": GATE_MONTHS_SQL,
    "gate_summary": GATE_SUMMARY_SQL,
    "robust_station_baseline": ROBUST_STATION_BASELINE_SQL,
    "anomaly_scores": ANOMALY_SCORES_SQL,
    "station_score_thresholds": STATION_SCORE_THRESHOLDS_SQL,
    "flag_anomalous_months": FLAG_ANOMALOUS_MONTHS_SQL,
    "anomaly_rates": ANOMALY_RATES_SQL,
    "describe_anomaly_scores": DESCRIBE_ANOMALY_SCORES_SQL,
    "top_anomaly_features": TOP_ANOMALY_FEATURES_SQL,
    "build_anomaly_table": BUILD_ANOMALY_TABLE_SQL,
    "seasonal_anomaly_table": SEASONAL_ANOMALY_TABLE_SQL,
    "flagged_anomalies": FLAGGED_ANOMALIES_SQL,
    "daily_to_anomalies": DAILY_TO_ANOMALIES_SQL,
    "flagged_month_explanations": FLAGGED_MONTH_EXPLANATIONS_SQL,
    "seasonal_profile": SEASONAL_PROFILE_SQL,
    "long_term_trend": LONG_TERM_TREND_SQL,
    "annual_climate_indices": ANNUAL_CLIMATE_INDICES_SQL,
    "stuck_sensor_runs": STUCK_SENSOR_RUNS_SQL,
    "temperature_spells": TEMPERATURE_SPELLS_SQL,
    "regional_climate_series": REGIONAL_CLIMATE_SERIES_SQL,
}
