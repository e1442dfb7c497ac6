"""Application events: load into the event table, check its contract, look up by property.

The event table stores ``properties`` twice: the JSON text exactly as received,
and a parsed VARIANT column (``props``) so lookups by key read a binary
encoding instead of re-parsing text; this stands in for a JSON index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorfold.functions.json import is_json, json_field
from mirrorfold.functions.time import utc_timestamp
from mirrorfold.operators.quality import Contract, check_contract
from mirrorfold.operators.ranking import first_per_key
from mirrorfold.sources.tables import FILE_PATH, ROW_INDEX

EVENT_COLUMNS = ["event_id", "event_time", "user_id", "event_type", "properties"]
#: Longest event type the event table accepts, in characters.
MAX_EVENT_TYPE = 100


def _row_uuid() -> Column:
    """A lower-case UUID-shaped id derived from the row's file and position.

    Deterministic, so a retried task produces the same id, and distinct for
    every row of every file.
    """
    h = F.sha2(F.concat_ws(":", F.lit("event"), F.col(FILE_PATH), F.col(ROW_INDEX).cast("string")), 256)
    return F.concat_ws("-", F.substr(h, F.lit(1), F.lit(8)), F.substr(h, F.lit(9), F.lit(4)),
                       F.substr(h, F.lit(13), F.lit(4)), F.substr(h, F.lit(17), F.lit(4)),
                       F.substr(h, F.lit(21), F.lit(12)))


def quarantine_reason() -> Column:
    """Why the event table refuses a row (the first rule it breaks), or NULL."""
    et, props = F.col("event_type"), F.col("properties")
    return (F.when(F.col("user_id").isNull(), F.lit("user_id_null"))
            .when(et.isNull(), F.lit("event_type_null"))
            .when(F.char_length(et) > MAX_EVENT_TYPE, F.lit("event_type_too_long"))
            .when(props.isNotNull() & ~is_json(props), F.lit("properties_invalid_json")))


def load_app_events(raw: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Raw events -> ``(events, quarantine)``.

    ``raw`` carries the file-order columns. Refused rows go to quarantine with
    a reason. A NULL ``event_id`` gets a generated id (``id_generated``), a NULL
    ``event_time`` becomes ``as_of``. Rows sharing an id keep one: earliest time,
    then smallest user, type and properties (NULL last).
    """
    reasoned = raw.withColumn("reason", quarantine_reason())
    quarantine = reasoned.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")
    accepted = reasoned.where(F.col("reason").isNull()).select(
        F.coalesce(F.col("event_id"), _row_uuid()).alias("event_id"),
        F.coalesce(F.col("event_time"), utc_timestamp(as_of)).alias("event_time"),
        "user_id", "event_type", "properties",
        F.col("event_id").isNull().alias("id_generated"))
    order = [F.col("event_time"), F.col("user_id"), F.col("event_type"),
             F.col("properties").isNull(), F.col("properties")]
    events = first_per_key(accepted, ["event_id"], order)
    return events.withColumn("props", F.try_parse_json("properties")), quarantine


def event_contract_violations(raw: DataFrame) -> DataFrame:
    """Rows of the raw feed that break each declared rule of the event table."""
    props = F.col("properties")
    contract = Contract(
        key="event_id", not_null=("event_time", "user_id", "event_type"),
        max_length={"event_type": MAX_EVENT_TYPE},
        extra={"properties_invalid_json": props.isNotNull() & ~is_json(props)})
    return check_contract(raw, contract)


def events_by_property(events: DataFrame, key: str, value: str) -> DataFrame:
    """Events whose top-level ``key`` holds ``value``.

    Matches a JSON string equal to ``value``, a boolean whose JSON text equals
    it, or a number of the same value, however it is written (12.5, 12.50 and
    1.25e1). Keys and strings compare exactly and may hold any character.
    Objects, arrays and JSON null never match.
    """
    field, wanted = json_field(F.col("properties"), key, "variant"), F.try_parse_json(F.lit(value))
    kind, wanted_kind = F.schema_of_variant(field), F.schema_of_variant(wanted)
    text, wanted_text = field.cast("string"), wanted.cast("string")
    numbers = ("BIGINT", "DECIMAL", "DOUBLE")

    def is_number(k: Column) -> Column:
        return F.substring_index(k, "(", 1).isin(*numbers)

    with_exponent = (kind == "DOUBLE") | (wanted_kind == "DOUBLE")
    same_number = is_number(wanted_kind) & is_json(F.lit(value)) & F.when(
        with_exponent, text.try_cast("double") == wanted_text.try_cast("double")).otherwise(text == wanted_text)
    return events.where(F.when(kind.isin("STRING", "BOOLEAN"), text == F.lit(value)).when(is_number(kind), same_number))
