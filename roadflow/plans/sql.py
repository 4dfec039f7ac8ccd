"""Shared fragments of the expected-result SQL that states what jobs return.

The expected-result SQL is plain SQL over the stored tables registered as views
under their names; tests run it on DuckDB and compare it with the Spark job.
"""

# Numbers read from text: blanks around them ignored, anything else NULL.
WHOLE = "CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({c}) AS {t}) END"
DECIMAL = (
    "CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "OR regexp_matches(trim({c}), '^[+-]?(nan|inf|infinity)$', 'i') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)

VALID = (
    "link_id IS NOT NULL AND speed IS NOT NULL AND travel_time IS NOT NULL AND status IS NOT NULL "
    "AND measurement_date IS NOT NULL AND status <> '-101' AND speed > 0 AND NOT isnan(speed) AND travel_time > 0"
)

TYPED_FEED = (
    "SELECT "
    + WHOLE.format(c="id", t="BIGINT")
    + " AS link_id, "
    + DECIMAL.format(c="speed")
    + " AS speed, "
    + WHOLE.format(c="travel_time", t="INTEGER")
    + " AS travel_time, status, data_as_of AS measurement_date, file_name, landed_at FROM feed_rows"
)

# Clean feed readings, repeats kept.
CLEAN_FEED = f"SELECT link_id, speed, travel_time, measurement_date FROM ({TYPED_FEED}) WHERE {VALID}"

# Clean feed readings, one per (link_id, measurement_date): the whole reading
# with the smallest speed, then the smallest travel time.
FEED_READINGS = (
    f"SELECT link_id, speed, travel_time, measurement_date FROM ({CLEAN_FEED}) "
    "QUALIFY row_number() OVER (PARTITION BY link_id, measurement_date ORDER BY speed, travel_time) = 1"
)

US_TIME = (
    "CASE WHEN regexp_matches({c}, '^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/([0-9]{{4}}) "
    "(0[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) (AM|PM)$') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) END"
)

TYPED_BULK = (
    "SELECT "
    + WHOLE.format(c="id", t="BIGINT")
    + " AS link_id, "
    + DECIMAL.format(c="speed")
    + " AS speed, "
    + WHOLE.format(c="travel_time", t="INTEGER")
    + " AS travel_time, status, "
    + US_TIME.format(c="data_as_of")
    + " AS measurement_date FROM speed_csv"
)

CLEAN_BULK = f"SELECT link_id, speed, travel_time, measurement_date FROM ({TYPED_BULK}) WHERE {VALID}"
