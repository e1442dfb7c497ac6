"""Event-table jobs over the raw application event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorfold.operators import events as E
from mirrorfold.plans.common import DEFAULT_AS_OF
from mirrorfold.sources import layers
from mirrorfold.sources.tables import read_input

#: Property looked up when the caller names none.
DEFAULT_KEY, DEFAULT_VALUE = "page", "/checkout"


def loaded_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    raw = read_input(spark, data_dir, "app_events", with_file_order=True)
    return E.load_app_events(raw, as_of)


def load_app_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load the event table ``raw.events`` (with a parsed ``props`` column) and its quarantine."""
    events, quarantine = loaded_events(spark, data_dir, as_of)
    table = layers.materialize(events, "raw", "events", sort_by=["event_time"])
    layers.materialize(quarantine, "raw", "events_quarantine")
    return table.select(*E.EVENT_COLUMNS)


def event_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the raw feed breaks the event table's declared rules."""
    return E.event_contract_violations(read_input(spark, data_dir, "app_events"))


def events_by_property(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY,
                       value: str = DEFAULT_VALUE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loaded events whose top-level property ``key`` equals ``value``."""
    events, _ = loaded_events(spark, data_dir, as_of)
    return (E.events_by_property(events.where(~F.col("id_generated")), key, value)
            .select(*E.EVENT_COLUMNS))


#: Rule violations of the raw event feed, in DuckDB SQL over ``app_events``.
EVENT_CONTRACT_VIOLATIONS_SQL = """
SELECT 'event_id_null' AS rule, count(*) FILTER (WHERE event_id IS NULL) AS violations FROM app_events
UNION ALL SELECT 'event_id_duplicate', count(event_id) - count(DISTINCT event_id) FROM app_events
UNION ALL SELECT 'event_time_null', count(*) FILTER (WHERE event_time IS NULL) FROM app_events
UNION ALL SELECT 'user_id_null', count(*) FILTER (WHERE user_id IS NULL) FROM app_events
UNION ALL SELECT 'event_type_null', count(*) FILTER (WHERE event_type IS NULL) FROM app_events
UNION ALL SELECT 'event_type_too_long', count(*) FILTER (WHERE length(event_type) > 100) FROM app_events
UNION ALL SELECT 'properties_invalid_json',
  count(*) FILTER (WHERE properties IS NOT NULL AND NOT json_valid(properties)) FROM app_events
"""
