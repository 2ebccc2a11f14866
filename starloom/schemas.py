"""Names, schemas and constants of the weather data model.

Operators take column names as arguments; the weather-specific names live
here so that a different feed only needs a different mapping.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five measures, in the order the fact table stores them.
MEASURES = ("avg_temp", "max_temp", "min_temp", "precipitation", "wind_speed")

# The same five measures in the order a lake object body lists them.
BODY_MEASURES = ("avg_temp", "max_temp", "min_temp", "wind_speed", "precipitation")

# Raw CSV header (after sanitising) -> canonical column name. The station
# code and location keep their names.
RAW_TO_CANONICAL = {
    "station_city": "city",
    "station_code": "station_code",
    "station_location": "station_location",
    "station_state": "state",
    "data_temperature_avg_temp": "avg_temp",
    "data_temperature_max_temp": "max_temp",
    "data_temperature_min_temp": "min_temp",
    "data_wind_speed": "wind_speed",
    "data_precipitation": "precipitation",
}

# Raw column carrying the observation date text.
RAW_DATE = "date_full"

# Raw measure columns, keyed by canonical measure name.
RAW_MEASURES = {canon: raw for raw, canon in RAW_TO_CANONICAL.items() if canon in MEASURES}

# Optional station fields: absent columns become null strings.
STATION_FIELDS = ("station_code", "station_location", "state")

# A lake body may name the average temperature this way instead.
BODY_ALIASES = {"avg_temp": "Data_Temperature_Avg_Temp"}

# Date layouts of the delivered CSV, tried in this order on the original text.
CSV_DATE_LAYOUTS = ("M/d/yyyy", "MM/dd/yyyy", "yyyy-MM-dd")

# Lake layout: objects live under this prefix, one per (city, date).
LAKE_PREFIX = "raw-weather"

# Default geography of each load (both are parameters of the jobs).
REFRESH_GEOGRAPHY = {"country": "Egypt", "region": "Middle East"}
VALIDATED_COUNTRY = "USA"

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("station_location", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
])

OBSERVATION_COLUMNS = tuple(f.name for f in OBSERVATION_SCHEMA.fields)

# Natural key of a station tuple and the order its dense key follows.
STATION_KEY = ("city", "state", "station_code", "station_location")

FACT_COLUMNS = ("location_id", "date_id", *MEASURES, "weather_id")
DIM_DATE_COLUMNS = ("date", "date_id", "year", "month", "day", "weekday")
DIM_STATION_COLUMNS = ("city", "location_id", "country", "region",
                       "station_code", "station_location")
DIM_CITY_COLUMNS = ("city", "location_id", "country", "region")
