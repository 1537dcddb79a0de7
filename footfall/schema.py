"""Event and table schemas. An event is a flat record of 21 fields, tagged by ``event_type``."""

PAGE_VIEW = "page_view"
CLICK = "click"
SEARCH = "search"
PRODUCT_VIEW = "product_view"
CART_EVENT = "cart_event"
EVENT_TYPES = (PAGE_VIEW, CLICK, SEARCH, PRODUCT_VIEW, CART_EVENT)

DWELL = "time_on_page_seconds"

# All event fields. A field is null for event types it does not apply to.
EVENT_FIELDS = (
    "event_type",
    "user_id",
    "session_id",
    "timestamp",
    "page_url",
    "page_type",
    DWELL,
    "referrer",
    "device_type",
    "country",
    "element_id",
    "element_type",
    "x_position",
    "y_position",
    "query",
    "results_count",
    "product_id",
    "product_name",
    "category",
    "price",
    "action",
)
DOUBLE_FIELDS = (DWELL, "price")
INTEGER_FIELDS = ("x_position", "y_position", "results_count")

# Read raw fields as strings, because a typed reader would lose quoted numbers such as "7".
RAW_EVENT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_FIELDS)

LANDED_FILE_SCHEMA = "object_key string, bucket string, size bigint, arrived_at timestamp, content binary"

TABLE_SCHEMAS = {
    "event_log": RAW_EVENT_SCHEMA,
    "event_feed": (
        "receipt_id bigint, received_at timestamp, event_type string, user_id string, "
        "session_id string, timestamp string"
    ),
    "landing_files": LANDED_FILE_SCHEMA,
    "arrival_notices": (
        "delivery_id bigint, received_at timestamp, records array<struct<s3: struct<"
        "bucket: struct<name: string>, object: struct<key: string, size: bigint>>>>"
    ),
    "shoppers": "user_id string, country string",
    "product_catalog": "product_id string, product_name string, category string, price double",
    "purchases": (
        "transaction_id string, user_id string, product_id string, "
        "timestamp timestamp, status string"
    ),
}

QUARANTINE_PREFIX = "quarantine/"
