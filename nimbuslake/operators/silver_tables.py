"""Building the three silver tables from observation rows.

All three are narrow projections (plus one generator for alerts): no shuffle,
one pass, and Catalyst prunes the nested Parquet columns each one needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbuslake import DEFAULT_TZ
from nimbuslake.functions import time as tm
from nimbuslake.functions.alerts import join_tags
from nimbuslake.functions.readings import current_fields, first_condition, one_hour, zero_if_missing
from nimbuslake.schemas import CLIMATE_NUMERIC, CLIMATE_SCHEMA, SILVER_SCHEMAS


def with_observation_time(df: DataFrame) -> DataFrame:
    """Rows that carry an observation time; only these can reach silver."""
    return df.where(F.col("current.dt").isNotNull())


def day_hour(epoch_col: str = "dt", tz: str = DEFAULT_TZ) -> list:
    """Local day and hour of the observation time, the silver partition keys."""
    return [tm.local_day(epoch_col, tz).alias("day"), tm.local_hour(epoch_col, tz).alias("hour")]


def flatten_current(df: DataFrame) -> DataFrame:
    """``capital`` and every field of ``current`` except the condition array."""
    return df.select("capital", *current_fields())


def precipitation_columns(df: DataFrame) -> DataFrame:
    """Replace the optional rain and snow structs with their one-hour amounts."""
    return (
        df.withColumn("rain_1h", one_hour("rain"))
        .withColumn("snow_1h", one_hour("snow"))
        .drop("rain", "snow")
    )


def epoch_columns_to_local(df: DataFrame, columns: list[str], tz: str = DEFAULT_TZ) -> DataFrame:
    """Replace epoch-second columns, in place, with local time text."""
    return df.withColumns({c: tm.epoch_to_local_text(c, tz) for c in columns})


def zero_fill_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL and NaN become 0 in the given numeric columns (default: all numeric ones)."""
    numeric = ("bigint", "int", "double", "float", "smallint", "tinyint")
    types = dict(df.dtypes)
    columns = columns or [c for c, t in df.dtypes if t in numeric]
    schema = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: zero_if_missing(F.col(c), schema[c]) for c in columns if types[c] in numeric})


def climate_rows(obs: DataFrame, tz: str = DEFAULT_TZ, carry: tuple[str, ...] = ()) -> DataFrame:
    """One flat row of current readings per observation with a time.

    ``carry`` names input columns kept after the climate columns (for example
    ``landed_at`` for a merge that needs to know which delivery is newest)."""
    timed = with_observation_time(obs)
    flat = precipitation_columns(timed.select("capital", *current_fields(), *carry))
    local = flat.withColumns({
        "day": tm.local_day("dt", tz),
        "hour": tm.local_hour("dt", tz),
    })
    local = epoch_columns_to_local(local, ["dt", "sunrise", "sunset"], tz)
    filled = zero_fill_numeric(local, CLIMATE_NUMERIC)
    return filled.select(*[f.name for f in CLIMATE_SCHEMA.fields], *carry)


def weather_rows(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The primary (first) condition of each observation, nothing filled."""
    cond = first_condition()
    return with_observation_time(obs).select(
        tm.epoch_to_local_text("current.dt", tz).alias("dt"),
        cond.getField("id").alias("id"),
        cond.getField("main").alias("main"),
        cond.getField("description").alias("description"),
        cond.getField("icon").alias("icon"),
        "capital",
        *day_hour("current.dt", tz),
    )


def alert_elements(obs: DataFrame) -> DataFrame:
    """One row per alert element: capital, observation dt and the alert struct ``a``.

    NULL or empty alert lists give no row; a NULL element gives one row."""
    return obs.select("capital", F.col("current.dt").alias("dt"), F.explode("alerts").alias("a"))


def alert_rows(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per alert per observation, with local times and joined tags."""
    el = alert_elements(with_observation_time(obs))
    return el.select(
        tm.epoch_to_local_text("dt", tz).alias("dt"),
        F.col("a.sender_name").alias("sender_name"),
        F.col("a.event").alias("event"),
        tm.epoch_to_local_text("a.start", tz).alias("start"),
        tm.epoch_to_local_text("a.end", tz).alias("end"),
        F.col("a.description").alias("description"),
        join_tags("a.tags").alias("tags"),
        "capital",
        *day_hour("dt", tz),
    )


BUILDERS = {"climate": climate_rows, "weather": weather_rows, "alert": alert_rows}


def silver_rows(table: str, obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    out = BUILDERS[table](obs, tz)
    return out.select(*[f.name for f in SILVER_SCHEMAS[table].fields])
