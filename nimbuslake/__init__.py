"""nimbuslake: a weather-observation lakehouse on Spark.

Raw API responses land in a bronze layer of JSON lines partitioned by place
and landing date. Batch and streaming loads turn them into three flat silver
Parquet tables (climate, weather, alert) partitioned by place, local day and
local hour. Around that core sit data-quality reports, time-series and alert
analytics, and a few learned models, all written as Spark DataFrame jobs.
"""

DEFAULT_TZ = "America/Sao_Paulo"
SILVER_TABLES = ("climate", "weather", "alert")
