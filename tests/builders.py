"""Small landed feeds built inside tests (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schema as S

ZIP_PLACES = {
    "90001": ("State A", "Town One", "34.1", "-118.1"),
    "90002": ("State A", "Town Two", "34.2", "-118.2"),
    "90003": ("State B", "Town Three", "34.3", "-118.3"),
}


def landing_row(batch_id: str, customerid: str | None, stamp: str | None, partner: str = "No",
                dependents: str | None = "No", zip_code: str | None = "90001", **overrides) -> tuple:
    """One landed CSV line as text, with plausible defaults for unlisted columns."""
    state, city, lat, lon = ZIP_PLACES.get(zip_code, ("State Z", "Nowhere", "30.0", "-100.0"))
    row = {c: None for c in S.LANDING_COLUMNS}
    row.update({
        "customerid": customerid, "count": "1", "country": "Freedonia", "state": state,
        "city": city, "zip_code": zip_code, "latitude": lat, "longitude": lon,
        "gender": "Female", "senior_citizen": "No", "partner": partner, "dependents": dependents,
        "tenure_months": "12", "phone_service": "Yes", "multiple_lines": "No",
        "internet_service": "DSL", "online_security": "No", "online_backup": "Yes",
        "device_protection": "No", "tech_support": "No", "streaming_tv": "No",
        "streaming_movies": "No", "contract": "Month-to-month", "paperless_billing": "Yes",
        "payment_method": "Mailed check", "monthly_charges": "29.85", "total_charges": "358.2",
        "churn_label": "No", "churn_value": "0", "churn_score": "40", "cltv": "3000",
        "churn_reason": None, "record_modified": stamp,
    })
    row.update(overrides)
    return tuple(row[c] for c in S.LANDING_COLUMNS) + (batch_id,)


def empty_control(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.CONTROL_SCHEMA)


B1, B2, B3 = "20240712235959", "20240713235959", "20240714235959"
