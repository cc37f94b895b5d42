"""Column names and table schemas shared by every job."""

# Maps each internal observation column to its source name (CSV header or JSON key).
SOURCE_NAMES = {
    "station_code": "CodigoEstacion",
    "sensor_code": "CodigoSensor",
    "observed_at": "FechaObservacion",
    "observed_value": "ValorObservado",
    "station_name": "NombreEstacion",
    "department": "Departamento",
    "municipality": "Municipio",
    "hydro_zone": "ZonaHidrografica",
    "latitude": "Latitud",
    "longitude": "Longitud",
    "sensor": "DescripcionSensor",
    "unit": "UnidadMedida",
    "entity": "Entidad",
}

# Raw columns are all strings. In a parsed reading, the numeric `value` replaces `observed_value`.
RAW_COLUMNS = list(SOURCE_NAMES)
READING_COLUMNS = [
    "value" if name == "observed_value" else name for name in RAW_COLUMNS
]

# The required columns of a reading. All other columns are labels.
MEASUREMENT_COLUMNS = ["observed_at", "value"]

# A series is one sensor at one station. A rain sensor's series is called a gauge.
SERIES_KEY = ["station_code", "sensor_code"]
POINT_KEY = [*SERIES_KEY, "observed_at"]
POSITION_COLUMNS = ["latitude", "longitude"]
CALENDAR_DAY_COLUMNS = ["year", "month", "day"]
MESSAGE_ID_COLUMNS = ["topic_partition", "topic_offset"]

RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
REVISION_SCHEMA = f"revision_id bigint, revised_at timestamp, {RAW_SCHEMA}"
LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
MESSAGE_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, received_at timestamp, payload binary"
)
SPEC_SCHEMA = (
    "sensor string, unit string, quantity string, base_unit string, unit_factor double, "
    "unit_shift double, min_valid double, max_valid double, max_step double"
)
