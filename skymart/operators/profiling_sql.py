"""Reference SQL (DuckDB dialect) for the input profiles."""

from skymart.operators.ingest import BRONZE_LISTING_COLUMNS
from skymart.operators.profiling import LISTING_REQUIRED, WEATHER_REQUIRED
from skymart.operators.silver_sql import SILVER_WEATHER_CTE
from skymart.plans.weather_sql import JOIN_COVERAGE_SQL, MEASURED_BUCKET_DISTRIBUTION_SQL

PROFILE_NUMERIC_SQL = """
WITH p AS (SELECT price AS v FROM listing_snapshots WHERE price IS NOT NULL AND NOT isnan(price)),
t AS (SELECT temperature_2m AS v FROM weather_observations WHERE temperature_2m IS NOT NULL AND NOT isnan(temperature_2m))
SELECT 'price' AS measure, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, median(v) AS median_value,
  stddev_samp(v) AS stddev_value, max(v) - min(v) AS range_value FROM p
UNION ALL
SELECT 'temperature_2m', min(v), max(v), avg(v), median(v), stddev_samp(v), max(v) - min(v) FROM t"""

_FREQ = """
SELECT '{col}' AS column_name, CAST(rank AS INTEGER) AS rank, value, CAST(cnt AS BIGINT) AS count,
  100.0 * cnt / (SELECT count(*) FROM {table}) AS percentage,
  CAST((SELECT count(DISTINCT CAST({col} AS VARCHAR)) FROM {table}) AS BIGINT) AS distinct_count
FROM (
  SELECT value, cnt, row_number() OVER (ORDER BY cnt DESC, value ASC) AS rank
  FROM (SELECT CAST({col} AS VARCHAR) AS value, count(*) AS cnt FROM {table} WHERE {col} IS NOT NULL GROUP BY 1)
) WHERE rank <= 10"""

PROFILE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    _FREQ.format(col=c, table=t)
    for c, t in [
        ("product_type", "listing_snapshots"),
        ("weather_category", "listing_snapshots"),
        ("weather_code", "weather_observations"),
    ]
)

PROFILE_TIME_RANGE_SQL = """
SELECT 'listing_snapshots' AS table_name, min(collection_timestamp) AS earliest, max(collection_timestamp) AS latest,
  CAST(floor(epoch_us(max(collection_timestamp) - min(collection_timestamp)) / 86400000000.0) AS BIGINT) AS days_elapsed
FROM listing_snapshots
UNION ALL
SELECT 'weather_observations', min(time), max(time),
  CAST(floor(epoch_us(max(time) - min(time)) / 86400000000.0) AS BIGINT)
FROM weather_observations"""

PROFILE_LOCATIONS_SQL = """
WITH rows AS (
  SELECT item_location AS loc, nullif(regexp_extract(item_location, '[0-9]{3}\\*\\*'), '') AS pattern
  FROM listing_snapshots
),
counts AS (SELECT pattern, count(*) AS rows FROM rows WHERE pattern IS NOT NULL GROUP BY pattern)
SELECT 'summary' AS kind, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS value, CAST(NULL AS BIGINT) AS rows,
  CAST(count(DISTINCT loc) AS BIGINT) AS distinct_locations, CAST(count(DISTINCT pattern) AS BIGINT) AS distinct_patterns,
  CAST(count_if(starts_with(loc, '{')) AS BIGINT) AS dict_rows
FROM rows
UNION ALL
SELECT 'pattern', CAST(rank AS INTEGER), pattern, CAST(rows AS BIGINT), NULL, NULL, NULL
FROM (SELECT *, row_number() OVER (ORDER BY rows DESC, pattern) AS rank FROM counts) WHERE rank <= 10"""

PROFILE_PRECIPITATION_SQL = "WITH" + SILVER_WEATHER_CTE + """
SELECT min(rain) AS min_rain, max(rain) AS max_rain, avg(rain) AS mean_rain, median(rain) AS median_rain,
  CAST(count_if(rain > 0) AS BIGINT) AS wet_hours, CAST(count_if(rain > 10) AS BIGINT) AS heavy_hours
FROM silver_weather WHERE rain IS NOT NULL"""


def _values(rows) -> str:
    return ", ".join("(" + ", ".join("'" + v.replace("'", "''") + "'" for v in r) + ")" for r in rows)


SCHEMA_COVERAGE_CTE = """
required AS (
  SELECT * FROM (VALUES """ + _values([("listings", c) for c in LISTING_REQUIRED] + [("weather", c) for c in WEATHER_REQUIRED]) + """)
    AS t(dataset, column_name)
),
listing_columns AS (
  SELECT 'listings' AS dataset, column_name FROM information_schema.columns WHERE table_name = 'listing_snapshots'
),
headers AS (
  SELECT file_name, arg_min(line, line_no) AS header FROM weather_export_lines WHERE starts_with(line, 'time,')
  GROUP BY file_name
),
header_columns AS (SELECT DISTINCT file_name, unnest(string_split(header, ',')) AS column_name FROM headers),
weather_columns AS (
  SELECT 'weather' AS dataset, column_name FROM header_columns GROUP BY column_name
  HAVING count(DISTINCT file_name) = (SELECT count(*) FROM headers)
),
coverage AS (
  SELECT r.dataset, r.column_name, (p.column_name IS NOT NULL) AS present
  FROM required r LEFT JOIN (SELECT * FROM listing_columns UNION ALL SELECT * FROM weather_columns) p
    ON p.dataset = r.dataset AND p.column_name = r.column_name
),
schema_coverage AS (
  SELECT *, 100.0 * count_if(present) OVER (PARTITION BY dataset) / count(*) OVER (PARTITION BY dataset)
    AS coverage_percent
  FROM coverage
)"""

SCHEMA_COVERAGE_SQL = "WITH" + SCHEMA_COVERAGE_CTE + "\nSELECT * FROM schema_coverage"

READINESS_SCORE_SQL = "WITH" + SCHEMA_COVERAGE_CTE + """,
join_coverage AS (""" + JOIN_COVERAGE_SQL + """),
totals AS (
  SELECT sum(missing) AS missing, avg(cov) AS compatibility_score FROM (
    SELECT dataset, count_if(NOT present) AS missing, any_value(coverage_percent) AS cov
    FROM schema_coverage GROUP BY dataset)
),
scored AS (
  SELECT least(greatest(100.0 - 5.0 * missing
      - CASE WHEN j.coverage_percent < 50 THEN 0.5 * (50.0 - j.coverage_percent) ELSE 0.0 END, 0.0), 100.0)
      AS quality_score,
    CAST(compatibility_score AS DOUBLE) AS compatibility_score
  FROM totals, join_coverage j
)
SELECT quality_score, compatibility_score,
  CASE WHEN quality_score >= 80 AND compatibility_score >= 80 THEN 'Ready'
       WHEN quality_score >= 60 AND compatibility_score >= 60 THEN 'Needs Minor Adjustments'
       ELSE 'Needs Major Work' END AS readiness
FROM scored"""

QUALITY_FINDINGS_SQL = "WITH" + SCHEMA_COVERAGE_CTE + """,
join_coverage AS (""" + JOIN_COVERAGE_SQL + """),
distribution AS (""" + MEASURED_BUCKET_DISTRIBUTION_SQL + """)
SELECT 'high' AS priority, 'missing_column' AS kind, dataset || '.' || column_name AS subject,
  CAST(NULL AS DOUBLE) AS metric FROM schema_coverage WHERE NOT present
UNION ALL
SELECT 'medium', 'low_join_coverage', 'dates', coverage_percent FROM join_coverage WHERE coverage_percent < 50
UNION ALL
SELECT 'low', 'unknown_weather', 'measured_bucket', CAST(hours AS DOUBLE) FROM distribution
WHERE measured_bucket = 'Unknown'"""

# Spark's simple type names for the DuckDB column types of the snapshot.
_SPARK_TYPE = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
  WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BOOLEAN' THEN 'boolean'
  WHEN 'DATE' THEN 'date' ELSE lower(data_type) END"""

_BRONZE_COLUMNS = ["ingest_id", "loaded_at", *BRONZE_LISTING_COLUMNS]

PROFILE_COLUMNS_SQL = """
WITH cols AS (
  SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, """ + _SPARK_TYPE + """ AS data_type
  FROM information_schema.columns WHERE table_name = 'listing_snapshots'
),
counts AS (
  SELECT count(*) AS __rows, """ + ", ".join(f"count_if({c} IS NULL) AS {c}" for c in _BRONZE_COLUMNS) + """
  FROM listing_snapshots
),
long AS (UNPIVOT counts ON """ + ", ".join(_BRONZE_COLUMNS) + """ INTO NAME column_name VALUE null_count)
SELECT cols.column_name, cols.position, cols.data_type, CAST(long.null_count AS BIGINT) AS null_count,
  CAST(long.__rows AS BIGINT) AS row_count
FROM cols JOIN long ON long.column_name = cols.column_name"""
