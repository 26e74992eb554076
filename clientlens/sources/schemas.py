"""Declared schemas of the eleven input tables.

No table has a unique key, any row may be duplicated, and strings are compared without normalising.
"""

SCHEMAS: dict[str, dict[str, str]] = {
    "client_revenue": {
        "client_id": "bigint",
        "reporting_date": "date",
        "product_id": "string",
        "revenue": "decimal(12,2)",
        "loaded_at": "timestamp",
    },
    "product_dict": {
        "product_id": "string",
        "product_name": "string",
    },
    "client_master": {
        "client_id": "bigint",
        "reporting_date": "date",
        "permanent_address_state_id": "int",
        "permanent_address_zip_id": "int",
    },
    "client_business_segment": {
        "client_id": "bigint",
        "reporting_date": "date",
        "business_segment_id": "string",
    },
    "segmentation_score": {
        "seg_score_id": "int",
        "client_id": "bigint",
        "reporting_date": "date",
        "cluster_id": "int",
    },
    "segmentation_dict": {
        "seg_score_id": "int",
        "cluster_id": "int",
        "segment_name": "string",
    },
    "clv_projection": {
        "client_id": "bigint",
        "reporting_date": "date",
        "micro_segment_id": "int",
        "current_clv": "decimal(18,2)",
        "type_of_observation": "string",
    },
    "scored_data": {
        "sample_id": "int",
        "model_id": "int",
        "client_id": "bigint",
        "reporting_date": "date",
        "scores": "decimal(18,6)",
        "flag": "int",
        "score_vector": "array<double>",
    },
    "campaign_transition": {
        "campaign_id": "bigint",
        "clv_cohort_from": "int",
        "clv_cohort_to": "int",
        "probability_before": "decimal(6,4)",
        "probability_after": "decimal(6,4)",
    },
    "trigger_data": {
        "trigger_id": "bigint",
        "client_id": "bigint",
        "trigger_type": "string",
        "triggered_at": "timestamp",
        "published_at": "timestamp",
    },
    "trigger_details": {
        "trigger_id": "bigint",
        "recorded_at": "timestamp",
        "status": "string",
        "note": "string",
    },
}

# Join key shared by most of the tables.
CLIENT_DATE_KEY = ["client_id", "reporting_date"]


def schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
