"""Raw hub telemetry: one flat JSON body per event, parsed with each hub's declared schema.

An event is valid when its body is a JSON object carrying a non-empty device id and a
``Timestamp`` in ISO 8601 with a UTC offset. Numbers are read as doubles whether written
as integers or not (a wind power of zero is the JSON integer ``0``). A redelivery is the
same body delivered again at a later offset: valid events are kept once per hub and body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wattsight.functions.times import parse_iso_offset


def _schema(strings: list[str], numbers: list[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in strings] +
                      [StructField(n, DoubleType()) for n in numbers])


# Declared schema of each hub's events: text fields, then measures (all doubles).
HUB_SCHEMAS: dict[str, StructType] = {
    "wind": _schema(["TurbineId", "Timestamp", "ParkName"],
                    ["WindSpeedMs", "RotorRPM", "PowerOutputKW", "GeneratorTempC", "VibrationMmS",
                     "NacelleOrientation", "AmbientTempC"]),
    "solar": _schema(["InverterId", "Timestamp", "Zone", "Anomaly", "FarmName"],
                     ["Irradiance", "PanelTempC", "PowerOutputKW", "Voltage", "Current", "Efficiency",
                      "AmbientTempC", "WindSpeedMs", "CapacityKW"]),
    "biogas": _schema(["DigesterId", "Timestamp", "Anomaly", "PlantName"],
                      ["DigesteurTempC", "pH", "BiogasFlowM3h", "MethanePct", "CO2Pct", "H2SPpm",
                       "PowerOutputKW", "SubstrateLevel"]),
    "battery": _schema(["BatteryId", "SiteId", "Timestamp", "Status"],
                       ["SocPct", "PowerMW", "TemperatureC", "CycleCount"]),
}

# Field naming the device in each hub's events.
DEVICE_FIELD = {"wind": "TurbineId", "solar": "InverterId", "biogas": "DigesterId", "battery": "BatteryId"}

RAW_SCHEMA = "hub string, partition_id int, seq bigint, enqueued_at timestamp, body string"


def parse_hub(raw: DataFrame, hub: str) -> DataFrame:
    """Rows of one hub with the parsed fields, ``device_id``, ``event_ts`` and ``valid``."""
    schema = HUB_SCHEMAS[hub]
    j = F.from_json(F.col("body"), schema)
    parsed = raw.filter(F.col("hub") == hub).withColumn("_j", j)
    dev = F.col("_j")[DEVICE_FIELD[hub]]
    ts = parse_iso_offset(F.col("_j")["Timestamp"])
    fields = [F.col("_j")[f.name].alias(f.name) for f in schema.fields]
    valid = dev.isNotNull() & (F.length(dev) > 0) & ts.isNotNull()
    return parsed.select("hub", "partition_id", "seq", "enqueued_at", "body", *fields,
                         dev.alias("device_id"), ts.alias("event_ts"),
                         F.coalesce(valid, F.lit(False)).alias("valid"))


def validity(raw: DataFrame) -> DataFrame:
    """Every raw row with ``valid`` and the parsed ``device_id`` / ``event_ts``, any hub, in one pass."""
    j = F.from_json(F.col("body"), _schema(["Timestamp", *DEVICE_FIELD.values()], []))
    known = F.col("hub").isin(*HUB_SCHEMAS.keys())
    dev = F.coalesce(*[F.when(F.col("hub") == hub, F.col("_j")[field]) for hub, field in DEVICE_FIELD.items()])
    ts = F.when(known, parse_iso_offset(F.col("_j")["Timestamp"]))
    valid = dev.isNotNull() & (F.length(dev) > 0) & ts.isNotNull()
    return raw.withColumn("_j", j).select("hub", "partition_id", "seq", "enqueued_at", "body", dev.alias("device_id"),
                                          ts.alias("event_ts"), F.coalesce(valid, F.lit(False)).alias("valid"))


def delivered_events(raw: DataFrame, hub: str) -> DataFrame:
    """Valid events of one hub with their parsed fields, redeliveries included."""
    return parse_hub(raw, hub).filter("valid").drop("partition_id", "seq", "enqueued_at", "valid")


def hub_events(raw: DataFrame, hub: str) -> DataFrame:
    """Distinct valid events of one hub: each body once, with its parsed fields.

    Redeliveries repeat the body text exactly, so de-duplication is on the body; it runs
    before parsing, on a hash of the text, so copies meet in one task whatever the device.
    """
    unplaced = [F.lit(None).cast(t).alias(c) for c, t in (("partition_id", "int"), ("seq", "bigint"), ("enqueued_at", "timestamp"))]
    bodies = raw.filter(F.col("hub") == hub).select("hub", "body").distinct()
    return delivered_events(bodies.select("*", *unplaced), hub).select("device_id", "event_ts", *HUB_SCHEMAS[hub].names, "body")


def anomaly_set(col: str = "Anomaly") -> Column:
    c = F.col(col)
    return c.isNotNull() & (c != "None")
