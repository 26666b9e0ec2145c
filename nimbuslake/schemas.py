"""Declared schemas. Every read in the library goes through one of these, so
no job depends on schema inference and an absent or empty table still has its
full set of columns."""

from pyspark.sql import types as T

def _f(name, dtype):
    return T.StructField(name, dtype, True)


S, L, D, B, I = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType()
TS, DATE = T.TimestampType(), T.DateType()
ONE_HOUR = T.StructType([_f("1h", D)])

ALERT_STRUCT = T.StructType([
    _f("description", S), _f("end", L), _f("event", S), _f("sender_name", S),
    _f("start", L), _f("tags", T.ArrayType(S)),
])
CONDITION_STRUCT = T.StructType([_f("description", S), _f("icon", S), _f("id", L), _f("main", S)])
CURRENT_STRUCT = T.StructType([
    _f("clouds", L), _f("dew_point", D), _f("dt", L), _f("feels_like", D), _f("humidity", L),
    _f("pressure", L), _f("sunrise", L), _f("sunset", L), _f("temp", D), _f("uvi", D),
    _f("visibility", L), _f("weather", T.ArrayType(CONDITION_STRUCT)), _f("wind_deg", L),
    _f("wind_speed", D), _f("wind_gust", D), _f("rain", ONE_HOUR), _f("snow", ONE_HOUR),
])

# One API payload, as the bronze reader parses it.
PAYLOAD_SCHEMA = T.StructType([
    _f("alerts", T.ArrayType(ALERT_STRUCT)), _f("current", CURRENT_STRUCT),
    _f("lat", D), _f("lon", D), _f("timezone", S), _f("timezone_offset", L),
])
PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]
# A file holds one payload object or an array of them; this schema reads both.
PAYLOAD_ARRAY_SCHEMA = T.ArrayType(PAYLOAD_SCHEMA)

# A payload plus the columns recovered from its bronze path and file.
OBSERVATION_SCHEMA = T.StructType(
    PAYLOAD_SCHEMA.fields + [_f("capital", S), _f("date", DATE), _f("landed_at", TS)]
)
# Bronze files read with partition discovery: payload plus capital and date.
BRONZE_READ_SCHEMA = T.StructType(PAYLOAD_SCHEMA.fields + [_f("capital", S), _f("date", DATE)])

CURRENT_FIELDS = [f.name for f in CURRENT_STRUCT.fields]
CURRENT_FLAT_FIELDS = [f for f in CURRENT_FIELDS if f != "weather"]
ALERT_FIELDS = ["sender_name", "event", "start", "end", "description", "tags"]

PARTITION_COLUMNS = ["capital", "day", "hour"]
_PARTS = [_f("capital", S), _f("day", DATE), _f("hour", I)]

CLIMATE_SCHEMA = T.StructType([
    _f("clouds", L), _f("dew_point", D), _f("dt", S), _f("feels_like", D), _f("humidity", L),
    _f("pressure", L), _f("sunrise", S), _f("sunset", S), _f("temp", D), _f("uvi", D),
    _f("visibility", L), _f("wind_deg", L), _f("wind_speed", D), _f("wind_gust", D),
    _f("rain_1h", D), _f("snow_1h", D),
] + _PARTS)
WEATHER_SCHEMA = T.StructType([
    _f("dt", S), _f("id", L), _f("main", S), _f("description", S), _f("icon", S),
] + _PARTS)
ALERT_TABLE_SCHEMA = T.StructType([
    _f("dt", S), _f("sender_name", S), _f("event", S), _f("start", S), _f("end", S),
    _f("description", S), _f("tags", S),
] + _PARTS)
SILVER_SCHEMAS = {"climate": CLIMATE_SCHEMA, "weather": WEATHER_SCHEMA, "alert": ALERT_TABLE_SCHEMA}

# Numeric reading columns of the climate table that are zero-filled.
CLIMATE_NUMERIC = [
    "clouds", "dew_point", "feels_like", "humidity", "pressure", "temp", "uvi",
    "visibility", "wind_deg", "wind_speed", "wind_gust", "rain_1h", "snow_1h",
]

TABLE_SCHEMAS = {
    "locations": T.StructType([
        _f("location_id", L), _f("name", S), _f("latitude", D), _f("longitude", D),
        _f("tz_name", S), _f("registered_at", TS),
    ]),
    "poll_responses": T.StructType([
        _f("response_id", L), _f("poll_id", L), _f("location_name", S), _f("requested_at", TS),
        _f("status_code", I), _f("latency_ms", I), _f("body", S),
    ]),
    "bronze_files": T.StructType([
        _f("path", S), _f("capital", S), _f("date", DATE), _f("landed_at", TS), _f("content", S),
    ]),
    "observations": OBSERVATION_SCHEMA,
    "recorded_calls": T.StructType([
        _f("call_id", L), _f("poll_id", L), _f("location_name", S), _f("requested_at", TS), _f("url", S),
        _f("status_code", I), _f("body", S),
    ]),
    "ingest_runs": T.StructType([
        _f("run_id", L), _f("attempt", I), _f("started_at", TS), _f("finished_at", TS),
        _f("status", S), _f("last_ingestion_at", S), _f("rows_read", L),
        _f("tables_done", T.ArrayType(S)),
    ]),
    "condition_codes": T.StructType([
        _f("code", L), _f("main", S), _f("description", S), _f("icon", S), _f("severity", I),
    ]),
}

# Flat form of an observation: nested lists become parallel arrays so the row
# is easy to compare, export and load into engines without nested types.
FLAT_OBSERVATION_COLUMNS = (
    ["capital", "date", "landed_at", "lat", "lon", "timezone", "timezone_offset"]
    + CURRENT_FLAT_FIELDS
    + ["weather_id", "weather_main", "weather_description", "weather_icon"]
    + ["alert_sender_name", "alert_event", "alert_start", "alert_end",
       "alert_description", "alert_tags"]
)
