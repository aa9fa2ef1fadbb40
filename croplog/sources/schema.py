"""The nine record tables and three command batches: schemas, keys, required columns, widths, defaults and references.

The metadata drives the generic integrity checks in `croplog.operators.constraints`, so one rule engine serves every
table. Widths are character counts after trailing blanks are removed, as a fixed-width text column stores them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Reference:
    """A column that must name an existing key of a parent table."""

    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    schema: T.StructType
    required: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(), "STRING": T.StringType(),
          "BOOLEAN": T.BooleanType(), "TIMESTAMP_NTZ": T.TimestampNTZType()}


def _struct(columns: str) -> T.StructType:
    """A nullable struct from "name TYPE, name TYPE" text; nullability is checked by the integrity rules instead."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


WEATHER = TableSpec(
    "weather", "weather_id",
    _struct("weather_id BIGINT, humidity INT, temperature INT, precipitation INT, overcast INT, wind_speed INT, "
            "wind_direction STRING, recorded_date TIMESTAMP_NTZ"),
    required=("weather_id", "humidity", "temperature", "precipitation", "overcast", "wind_speed", "wind_direction",
              "recorded_date"),
    widths={"wind_direction": 2},
    defaults={"wind_direction": "N"},
)

PLANT_TYPE = TableSpec(
    "plant_type", "plant_type_id",
    _struct("plant_type_id BIGINT, plant_name STRING, plant_breed STRING, days_to_harvest INT, description STRING, "
            "archived BOOLEAN"),
    required=("plant_type_id", "plant_name", "plant_breed", "days_to_harvest", "description", "archived"),
    widths={"plant_name": 40, "plant_breed": 40, "description": 1000},
    defaults={"days_to_harvest": 0, "description": "", "archived": False},
)

CARE_ACTION = TableSpec(
    "care_action", "action_id",
    _struct("action_id BIGINT, planted BOOLEAN, watered BOOLEAN, fertilized BOOLEAN, depested BOOLEAN, "
            "no_action BOOLEAN"),
    required=("action_id", "planted", "watered", "fertilized", "depested", "no_action"),
    defaults={"planted": False, "watered": False, "fertilized": False, "depested": False, "no_action": False},
)

FIELD_LOCATION = TableSpec(
    "field_location", "location_id",
    _struct("location_id BIGINT, field_column INT, field_row INT, field_name STRING"),
    required=("location_id", "field_column", "field_row", "field_name"),
    widths={"field_name": 30},
)

PHOTO = TableSpec(
    "photo", "photo_id",
    _struct("photo_id BIGINT, photo_path STRING, width INT, height INT"),
    required=("photo_id", "photo_path", "width", "height"),
    widths={"photo_path": 60},
)

SOIL_CONDITION = TableSpec(
    "soil_condition", "soil_cond_id",
    _struct("soil_cond_id BIGINT, recorded_date TIMESTAMP_NTZ, ph DOUBLE, moisture_lvl DOUBLE, nitrogen_lvl DOUBLE, "
            "phosphorus_lvl DOUBLE"),
    required=("soil_cond_id", "recorded_date", "ph", "moisture_lvl", "nitrogen_lvl", "phosphorus_lvl"),
)

PLANT = TableSpec(
    "plant", "plant_id",
    _struct("plant_id BIGINT, plant_type_id BIGINT, harvest_id BIGINT, tended_id BIGINT, location_id BIGINT, "
            "photo_id BIGINT, archived INT"),
    # harvest_id, tended_id, location_id and photo_id are optional notes, not references.
    required=("plant_id", "plant_type_id", "archived"),
    defaults={"archived": 0},
    references=(Reference("plant_type_id", "plant_type", "plant_type_id"),),
)

HARVEST = TableSpec(
    "harvest", "harvest_id",
    _struct("harvest_id BIGINT, plant_id BIGINT, recorded_date TIMESTAMP_NTZ, num_harvest DOUBLE, num_waste DOUBLE"),
    required=("harvest_id", "plant_id", "recorded_date", "num_harvest", "num_waste"),
    references=(Reference("plant_id", "plant", "plant_id"),),
)

TENDED = TableSpec(
    "tended", "tended_id",
    _struct("tended_id BIGINT, plant_id BIGINT, action_id BIGINT, soil_cond_id BIGINT, recorded_date TIMESTAMP_NTZ, "
            "plant_condition STRING"),
    required=("tended_id", "plant_id", "action_id", "soil_cond_id", "recorded_date", "plant_condition"),
    widths={"plant_condition": 30},
    references=(Reference("plant_id", "plant", "plant_id"), Reference("action_id", "care_action", "action_id"),
                Reference("soil_cond_id", "soil_condition", "soil_cond_id")),
)

# Parents come before children, which is also the order a full load checks and publishes them in.
RECORD_TABLES: dict[str, TableSpec] = {s.name: s for s in (
    PLANT_TYPE, CARE_ACTION, FIELD_LOCATION, PHOTO, SOIL_CONDITION, WEATHER, PLANT, HARVEST, TENDED)}

# Change command batches: one row per command, applied in seq order.
WEATHER_EDITS = _struct(
    "seq BIGINT, weather_id BIGINT, humidity INT, temperature INT, precipitation INT, overcast INT, wind_speed INT, "
    "wind_direction STRING, recorded_date STRING, archive BOOLEAN")
PLANT_EDITS = _struct(
    "seq BIGINT, plant_id BIGINT, plant_type_id BIGINT, harvest_id BIGINT, tended_id BIGINT, location_id BIGINT, "
    "archived INT")
TYPE_EDITS = _struct(
    "seq BIGINT, plant_type_id BIGINT, plant_name STRING, plant_breed STRING, days_to_harvest INT, description STRING, "
    "archived INT")

COMMAND_TABLES: dict[str, T.StructType] = {
    "weather_edits": WEATHER_EDITS, "plant_edits": PLANT_EDITS, "type_edits": TYPE_EDITS}

# The outcome of one change command.
OUTCOME = _struct("seq BIGINT, id BIGINT, status STRING, success BOOLEAN, message STRING")

# One broken integrity rule.
VIOLATION = _struct("table STRING, row_key BIGINT, column_name STRING, rule STRING")


def schema_of(name: str) -> T.StructType:
    if name in RECORD_TABLES:
        return RECORD_TABLES[name].schema
    if name in COMMAND_TABLES:
        return COMMAND_TABLES[name]
    raise KeyError(f"unknown table {name!r}")
