"""Names, keys and schemas of the input tables."""

WEEKLY_SALES = "weekly_sales"
CLEAN_WEEKLY_SALES = "clean_weekly_sales"
SALES_CHANGES = "weekly_sales_changes"
UPLOAD_LINES = "upload_lines"
CHECKOUTS = "checkouts"
SALES_AREAS = "sales_areas"
BUSINESS_EVENTS = "business_events"
EVENT_ROLLOUTS = "event_rollouts"

# Identifies a weekly time series: one customer group on one platform in one region.
SERIES_KEY = ("region", "platform", "segment", "customer_type")

# The grain of the weekly report. The raw report may contain duplicate keys.
WEEKLY_KEY = ("week_date", *SERIES_KEY)

RAW_COLUMNS = {
    "week_date": "string",
    "region": "string",
    "platform": "string",
    "segment": "string",
    "customer_type": "string",
    "transactions": "bigint",
    "sales": "bigint",
}

CLEAN_COLUMNS = {
    "week_date": "date",
    "week_number": "int",
    "month_number": "int",
    "year": "int",
    "region": "string",
    "platform": "string",
    "segment": "string",
    "age_band": "string",
    "demographic": "string",
    "customer_type": "string",
    "transactions": "bigint",
    "sales": "bigint",
    "avg_transactions": "decimal(23,2)",
}

TABLE_SCHEMAS = {
    WEEKLY_SALES: RAW_COLUMNS,
    CLEAN_WEEKLY_SALES: CLEAN_COLUMNS,
    SALES_CHANGES: {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **RAW_COLUMNS,
    },
    UPLOAD_LINES: {
        "line_id": "bigint",
        "file_id": "bigint",
        "line_no": "int",
        "line_text": "string",
    },
    CHECKOUTS: {
        "checkout_id": "bigint",
        "customer_id": "bigint",
        "paid_at": "timestamp_ntz",
        "sent_at": "timestamp_ntz",
        "region": "string",
        "platform": "string",
        "segment": "string",
        "customer_type": "string",
        "amount_cents": "bigint",
    },
    SALES_AREAS: {"area": "string", "parent_area": "string"},
    BUSINESS_EVENTS: {
        "event_id": "bigint",
        "event_name": "string",
        "event_date": "date",
        "width_weeks": "int",
        "platform": "string",
    },
    EVENT_ROLLOUTS: {
        "rollout_id": "bigint",
        "event_id": "bigint",
        "region": "string",
        "start_date": "date",
    },
}


def get_schema_ddl(table_name: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}"
        for column, data_type in TABLE_SCHEMAS[table_name].items()
    )
