"""Table schemas as mappings from column name to Spark type. Schemas are never inferred from data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

MESSAGE = {"msg_id": "bigint", "received_at": "timestamp", "body": "string"}

# Lineage columns identifying a row's source message. Null for rows that were not ingested from a message.
DELIVERY = {"batch_id": "bigint", "received_at": "timestamp", "msg_id": "bigint"}

QUARANTINE = {"feed": "string", **DELIVERY, "reason": "string", "body": "string"}

BATCH_LOG = {
    "feed": "string",
    "batch_id": "bigint",
    "first_msg_id": "bigint",
    "last_received_at": "timestamp",
    "messages": "bigint",
    "rejected": "bigint",
    "delivered": "bigint",
}

REFRESH_LOG = {
    "refresh_time": "timestamp",
    "item_rows": "bigint",
    "threshold_rows": "bigint",
    "master_tags": "bigint",
    "inventory_cells": "bigint",
    "vacated_cells": "bigint",
    "expired_cells": "bigint",
    "total_qty": "bigint",
}

SIGHTING = {
    "epc_nbr": "string",
    "last_obsv_time": "timestamp",
    "tag_id": "string",
    "zone_name": "string",
    "floor": "string",
    "facility": "string",
    "x_coord": "double",
    "y_coord": "double",
}

TAG_MASTER = {**SIGHTING, "last_updt_time": "timestamp", "upc_nbr": "string"}

# The inventory key: a cell is one product at one location.
CELL = {
    "upc_nbr": "string",
    "floor": "string",
    "zone_name": "string",
    "facility": "string",
}

INVENTORY = {**CELL, "qty": "bigint", "last_updt_time": "timestamp"}

SMOOTHED = {
    "epc_nbr": "string",
    "fromx_ma": "double",
    "fromy_ma": "double",
    "tox_ma": "double",
    "toy_ma": "double",
    "fromx_wma": "double",
    "fromy_wma": "double",
    "tox_wma": "double",
    "toy_wma": "double",
    "calc_time": "timestamp",
}

CATALOG = {
    "upc_nbr": "string",
    "dept_nbr": "bigint",
    "retail_price": "double",
    "item_cost": "double",
    "item_nbr": "bigint",
    "avg_rate_of_sale": "double",
    "item_desc": "string",
    "mfg_name": "string",
    "shelf_qty": "int",
    "on_hand": "int",
}

DEPARTMENT = {
    "dept_nbr": "bigint",
    "dept_desc": "string",
    "zone_name": "string",
    "floor": "string",
    "facility": "string",
}

LABEL_REQUEST = {
    "order_no": "bigint",
    "barcode": "string",
    "prefix_len": "int",
    "serial_no": "bigint",
    "requested_at": "timestamp",
}

CROSSING_AUDIT = {
    "audit_id": "bigint",
    "epc_nbr": "string",
    "observation_time": "timestamp",
    "verdict": "string",
    "audited_at": "timestamp",
}

EXPORT_FILE = {
    "file_id": "bigint",
    "feed": "string",
    "file_format": "string",
    "file_text": "string",
}

TEXT_LINE = {"line_no": "bigint", "line": "string"}

REJECTED_LINE = {"feed": "string", "file_id": "bigint", **TEXT_LINE}

SUBSCRIPTION = {
    "filter_id": "bigint",
    "feed": "string",
    "job_id": "string",
    "epc": "string",
    "from_zone": "string",
    "to_zone": "string",
    "from_facility": "string",
    "to_facility": "string",
    "threshold": "string",
    "min_distance": "int",
    "zone_transitions_only": "boolean",
}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer prunes from joins and unions."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
        .limit(0)
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def with_missing_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add any schema columns missing from `df` as typed nulls."""
    existing_cols = set(df.columns)
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`"
        for name, dtype in schema.items()
        if name not in existing_cols
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df
