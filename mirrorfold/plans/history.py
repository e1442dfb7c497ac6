"""Jobs that look back: row versions, orders as they were, schema changes, snapshot checks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorfold.functions.ddl import apply_actions, column_actions
from mirrorfold.operators import changes as C
from mirrorfold.operators import evolution
from mirrorfold.operators import versions as V
from mirrorfold.plans.changes import USERS, data_changes, mirror_tables, reloads
from mirrorfold.sources.tables import read_input

ORDERS = "public.orders"
#: Mirrored tables with an exported snapshot, and where it is read from.
SNAPSHOTS = {USERS: "mirror_users", ORDERS: "mirror_orders", "public.stock_levels": "mirror_stock_levels"}


def row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every mirrored row with the log range in which it was valid."""
    return V.row_versions(data_changes(spark, data_dir))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order beside its user as the user was at that moment."""
    def versions(table: str) -> DataFrame:
        return V.row_versions(data_changes(spark, data_dir, table=table))

    order = F.from_json("data", "user_id long, status string, total_cents long, currency string")
    orders = versions(ORDERS).select(F.col("id").alias("order_id"), F.col("valid_from").alias("order_lsn"),
                                     F.col("from_ts").alias("changed_at"), F.inline(F.array(order)))
    user = F.from_json("user.data", "email string, name string, is_active boolean")
    return V.valid_at(orders, versions(USERS), "user_id", "order_lsn", "user").select(
        *orders.columns, F.col("user.valid_from").alias("user_lsn"), user["email"].alias("user_email"),
        user["name"].alias("user_name"), user["is_active"].alias("user_is_active"))


def snapshot_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported snapshot: does it, with all later changes, give the rows that all changes give?

    Rows are compared as JSON text of the snapshot's columns, all read with the
    snapshot's types, so one pass serves tables of any shape.
    """
    starts = (reloads(spark, data_dir).where((F.col("status") == "completed") & F.col("table_name").isin(*SNAPSHOTS))
              .groupBy("table_name").agg(F.max("start_marker_lsn").alias("start")))
    exported, image = None, F.lit(None).cast("string")
    for table, source in SNAPSHOTS.items():
        frame = read_input(spark, data_dir, source)
        typed = C.typed_image("data", frame.schema)
        image = F.when(F.col("table_name") == table, F.to_json(typed, {"ignoreNullFields": "false"})).otherwise(image)
        row = F.to_json(F.struct(*frame.columns), {"ignoreNullFields": "false"})
        rows = frame.select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"), row.alias("payload"))
        exported = rows if exported is None else exported.unionByName(rows)
    snapshot = exported.join(starts, on="table_name").select(
        "table_name", "id", F.col("start").alias("lsn"), F.lit("set").alias("kind"), "payload")
    changes = data_changes(spark, data_dir).where(F.col("table_name").isin(*SNAPSHOTS))
    events = C.key_events(changes, image).join(starts, on="table_name")
    later = events.where(F.col("lsn") > F.col("start")).drop("start")
    rebuilt = C.latest_state(snapshot.unionByName(later)).select("table_name", "id", F.col("payload").alias("rebuilt"))
    live = C.latest_state(events.drop("start")).select("table_name", "id", F.col("payload").alias("live"))
    here, there = F.col("rebuilt").isNotNull(), F.col("live").isNotNull()
    compared = rebuilt.join(live, on=["table_name", "id"], how="full").groupBy("table_name").agg(
        F.count("rebuilt").alias("rebuilt_rows"), F.count("live").alias("live_rows"),
        F.count_if(F.col("rebuilt") == F.col("live")).alias("matching"),
        F.count_if(F.col("rebuilt") != F.col("live")).alias("different"),
        F.count_if(here & ~there).alias("only_rebuilt"), F.count_if(there & ~here).alias("only_live"))
    sizes = snapshot.groupBy("table_name").agg(F.count("*").alias("snapshot_rows"))
    counts = ["snapshot_rows", *compared.columns[1:]]
    return (starts.join(sizes, on="table_name", how="left").join(compared, on="table_name", how="left")
            .select("table_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]))


def _schema_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for table in batch.to_pylist():
            columns = list(zip(table["column_names"], table["column_types"], strict=True))
            out.append((table["table_name"], 0, None, columns))
            for change in table["commands"] or []:
                after = apply_actions(columns, column_actions(change["ddl_command"] or ""))
                if after != columns:
                    columns = after
                    out.append((table["table_name"], out[-1][1] + 1, change["lsn"], columns))
        yield pa.record_batch({
            "table_name": pa.array([v[0] for v in out], pa.string()), "version": pa.array([v[1] for v in out], pa.int32()),
            "lsn": pa.array([v[2] for v in out], pa.int64()),
            "column_names": pa.array([[n for n, _ in v[3]] for v in out], pa.list_(pa.string())),
            "column_types": pa.array([[t for _, t in v[3]] for v in out], pa.list_(pa.string()))})


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of each table after every schema change in either source's log.

    Fails on a column change that cannot be read.
    """
    tables = mirror_tables(spark, data_dir)
    logs = [C.split_ddl(C.select_changes(C.normalize_changes(read_input(spark, data_dir, log)), tables))
            for log in ("change_log", "shop_changes")]
    commands = (logs[0].unionByName(logs[1]).where(F.col("ddl_command").rlike(r"(?i)^\s*ALTER\s+TABLE\b"))
                .groupBy(F.col("target_table").alias("table_name"))
                .agg(F.array_sort(F.collect_list(F.struct("lsn", "ddl_command"))).alias("commands")))
    return (read_input(spark, data_dir, "table_schemas").select("table_name", "column_names", "column_types")
            .join(commands, on="table_name", how="left")
            .mapInArrow(_schema_versions, "table_name string, version int, lsn long, "
                                          "column_names array<string>, column_types array<string>"))


def evolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the second source's keyed tables, in their newest schema, one row per value."""
    log = C.normalize_changes(read_input(spark, data_dir, "shop_changes"))
    schemas = read_input(spark, data_dir, "table_schemas")
    ddl = C.split_ddl(C.select_changes(log, mirror_tables(spark, data_dir)))
    keyed = schemas.where(F.size("key_columns") > 0).select("table_name")
    changes = log.where(F.col("change_type").isin(*C.CHANGE_TYPES)).join(keyed, on="table_name", how="left_semi")
    return evolution.evolved_rows(C.one_per_lsn(changes), schemas, ddl)
