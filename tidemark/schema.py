"""Column names, types and constants of the churn warehouse.

The landing feed arrives as text under its CSV header names; staging holds the
same 33 business columns under warehouse names with pinned types. The star
schema has three dimensions (location, service bundle, type-2 customer) and
one fact table, plus a control table with one load watermark per target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Landed CSV header names, in file order, and the staging name of each.
# Underscores are dropped except in zip_code and the four churn columns.
LANDING_TO_STAGING = [
    ("customerid", "customerid"),
    ("count", "count"),
    ("country", "country"),
    ("state", "state"),
    ("city", "city"),
    ("zip_code", "zip_code"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("gender", "gender"),
    ("senior_citizen", "seniorcitizen"),
    ("partner", "partner"),
    ("dependents", "dependents"),
    ("tenure_months", "tenure"),
    ("phone_service", "phoneservice"),
    ("multiple_lines", "multiplelines"),
    ("internet_service", "internetservice"),
    ("online_security", "onlinesecurity"),
    ("online_backup", "onlinebackup"),
    ("device_protection", "deviceprotection"),
    ("tech_support", "techsupport"),
    ("streaming_tv", "streamingtv"),
    ("streaming_movies", "streamingmovies"),
    ("contract", "contract"),
    ("paperless_billing", "paperlessbilling"),
    ("payment_method", "paymentmethod"),
    ("monthly_charges", "monthlycharges"),
    ("total_charges", "totalcharges"),
    ("churn_label", "churn_label"),
    ("churn_value", "churn_value"),
    ("churn_score", "churn_score"),
    ("cltv", "cltv"),
    ("churn_reason", "churn_reason"),
    ("record_modified", "record_modified"),
]

LANDING_COLUMNS = [landed for landed, _ in LANDING_TO_STAGING]
STAGING_COLUMNS = [staged for _, staged in LANDING_TO_STAGING]
BATCH_ID = "batch_id"
STAMP = "record_modified"
LANDED_STAMP = "landed_stamp"

# Staging types; every column not listed here is text.
BIGINT_COLUMNS = ["count", "zip_code", "tenure", "churn_value", "churn_score", "cltv"]
DOUBLE_COLUMNS = ["latitude", "longitude", "monthlycharges", "totalcharges"]
TIMESTAMP_COLUMNS = [STAMP]


def staging_type(name: str) -> T.DataType:
    if name in BIGINT_COLUMNS:
        return T.LongType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    if name in TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    return T.StringType()


STAGING_SCHEMA = T.StructType([T.StructField(c, staging_type(c)) for c in STAGING_COLUMNS])


def ddl(schema: T.StructType) -> str:
    """A struct type as a DDL column list."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)

# Type names used when reporting inferred landing types against pinned ones.
PINNED_LANDING_TYPES = {
    landed: {T.LongType(): "bigint", T.DoubleType(): "double",
             T.TimestampNTZType(): "timestamp"}.get(staging_type(staged), "string")
    for landed, staged in LANDING_TO_STAGING
}

# The operational source table: landed names with source types.
SOURCE_SCHEMA = T.StructType(
    [T.StructField(landed, T.StringType() if landed == "total_charges" else staging_type(staged))
     for landed, staged in LANDING_TO_STAGING]
)

# Dimension members and tracked attributes.
LOCATION_COLUMNS = ["country", "state", "city", "zip_code", "latitude", "longitude"]
SERVICE_COLUMNS = [
    "customerid", "phoneservice", "multiplelines", "internetservice", "onlinesecurity",
    "onlinebackup", "deviceprotection", "techsupport", "streamingtv", "streamingmovies",
]
BILLING_COLUMNS = ["contract", "paperlessbilling", "paymentmethod"]
CUSTOMER_ATTRIBUTES = ["gender", "seniorcitizen", "partner", "dependents"]
CUSTOMER_COLUMNS = ["customer_key", "customerid", *CUSTOMER_ATTRIBUTES,
                    "effectivedate", "enddate", "iscurrent"]
FACT_MEASURES = ["churn_label", "churn_value", "churn_score", "cltv", "churn_reason"]
FACT_COLUMNS = ["churn_key", "customer_key", "location_key", "service_key", *FACT_MEASURES]

LOCATION_SCHEMA = "location_key bigint, country string, state string, city string, " \
                  "zip_code int, latitude double, longitude double"
SERVICE_SCHEMA = "service_key bigint, " + ", ".join(f"{c} string" for c in SERVICE_COLUMNS)
CUSTOMER_SCHEMA = "customer_key bigint, customerid string, gender string, seniorcitizen string, " \
                  "partner string, dependents string, effectivedate date, enddate date, " \
                  "iscurrent boolean"
FACT_SCHEMA = "churn_key bigint, customer_key bigint, location_key bigint, service_key bigint, " \
              "churn_label string, churn_value int, churn_score int, cltv int, churn_reason string"
CONTROL_SCHEMA = "table_name string, last_load_timestamp timestamp_ntz"

# Control-table names of the load targets, in load order, and the extract cursor.
STAGING_TARGET = "dw.staging_churn"
LOCATION_TARGET = "dw.dim_location"
SERVICE_TARGET = "dw.dim_service"
CUSTOMER_TARGET = "dw.dim_customer"
FACT_TARGET = "dw.fact_churn"
EXTRACT_CURSOR = "source.extract_cursor"
LOAD_TARGETS = [STAGING_TARGET, LOCATION_TARGET, SERVICE_TARGET, CUSTOMER_TARGET, FACT_TARGET]

# Watermark of a target that was never loaded, and the open end of a version.
WATERMARK_FLOOR = dt.datetime(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)

# Integer range of the fact measures (the warehouse declares them INT).
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
