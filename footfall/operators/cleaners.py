"""Cleaning profiles for raw events. Step order determines which rows count as duplicates.

The *wide* profile keeps all events in one table and fills nulls with constants. The *typed*
profile builds one table per event type, drops incomplete rows, normalises labels and imputes
missing dwell time with the mean.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.cleaning import (
    cast_events,
    cast_numerics,
    dedup_events,
    drop_incomplete,
    fill_categories,
    fill_zero,
    impute_mean,
    normalize_text,
    filter_by_type,
    parse_timestamps,
)
from footfall.operators.scaling import (
    guarded_moments,
    guarded_range,
    minmax,
    rescale,
    zscore,
)
from footfall.schema import CART_EVENT, CLICK, DWELL, PAGE_VIEW, PRODUCT_VIEW, SEARCH

# Fill values for null categorical columns in each profile.
WIDE_DEFAULTS = {
    "country": "unknown",
    "device_type": "unknown",
    "referrer": "direct",
    "page_type": "unknown",
}
TYPED_DEFAULTS = {"country": "UNKNOWN", "device_type": "UNKNOWN", "referrer": "DIRECT"}

# Required fields per event type. The typed profile drops an event if any of them is null.
CRITICAL_FIELDS = {
    PAGE_VIEW: ("page_url", "page_type", "timestamp"),
    CLICK: ("x_position", "y_position", "element_id"),
    SEARCH: ("query",),
    PRODUCT_VIEW: ("product_id", "category", "price"),
    CART_EVENT: ("product_id", "action"),
}

_COMMON_COLUMNS = ("user_id", "session_id", "timestamp", "event_date")
_PAGE_COLUMNS = ("page_url", "page_type", DWELL, "referrer", "device_type", "country")
_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price")


def fill_events(raw: DataFrame, together: str | None = None) -> DataFrame:
    """Deduplicate events, cast fields and fill nulls (first stage of the wide profile).

    ``together`` names a downstream grouping column. Rows that share its value are co-located
    during deduplication.
    """
    return (
        dedup_events(raw, together=together)
        .transform(parse_timestamps)
        .transform(cast_numerics)
        .transform(fill_categories, WIDE_DEFAULTS)
        .transform(fill_zero)
    )


def scale_events(filled_events: DataFrame) -> DataFrame:
    """Add ``time_z``, fitted on page views, and ``price_norm`` (second wide profile stage)."""
    page_view_dwell = F.when(F.col("event_type") == PAGE_VIEW, F.col(DWELL))
    return rescale(
        filled_events,
        time_z=(DWELL, guarded_moments(page_view_dwell)),
        price_norm=("price", guarded_range("price")),
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Clean all events as one wide table."""
    return scale_events(fill_events(raw))


def clean_page_views(raw: DataFrame) -> DataFrame:
    """Clean page views, imputing missing dwell time with the mean truncated to whole seconds.

    Country and referrer are normalised after deduplication, so views that differ only in the
    case or padding of those columns are all kept.
    """
    return (
        dedup_events(_filter_complete_events(raw, PAGE_VIEW))
        .transform(cast_events)
        .transform(impute_mean, DWELL, truncate=True)
        .transform(fill_categories, TYPED_DEFAULTS)
        .transform(normalize_text, lower=["page_type", "device_type"])
        .transform(dedup_events, floods=False)
        .transform(normalize_text, lower=["referrer"], upper=["country"])
        .select(*_COMMON_COLUMNS, *_PAGE_COLUMNS)
        .transform(zscore, DWELL, "time_zscore")
    )


def clean_product_views(raw: DataFrame) -> DataFrame:
    """Clean product views, imputing missing dwell time with the exact mean and scaling price."""
    return (
        dedup_events(_filter_complete_events(raw, PRODUCT_VIEW))
        .transform(normalize_text, lower=["category"])
        .transform(cast_events)
        .transform(impute_mean, DWELL)
        .transform(dedup_events, floods=False)
        .select(*_COMMON_COLUMNS, *_PRODUCT_COLUMNS, DWELL)
        .transform(minmax, "price", "price_norm")
    )


def clean_clicks(raw: DataFrame) -> DataFrame:
    """Clean clicks, casting positions to integers and normalising element types."""
    return _normalize_and_dedup(raw, CLICK, "element_type").select(
        *_COMMON_COLUMNS,
        "page_url",
        "element_id",
        "element_type",
        "x_position",
        "y_position"
    )


def clean_searches(raw: DataFrame) -> DataFrame:
    """Clean searches, normalising query text and casting result counts to integers."""
    searches = _normalize_and_dedup(raw, SEARCH, "query")
    return searches.select(*_COMMON_COLUMNS, "query", "results_count")


def clean_cart_events(raw: DataFrame) -> DataFrame:
    """Clean cart events, normalising actions. Unrecognised actions are kept."""
    cart_events = _normalize_and_dedup(raw, CART_EVENT, "action")
    return cart_events.select(*_COMMON_COLUMNS, *_PRODUCT_COLUMNS, "action")


TYPED_CLEANERS = {
    PAGE_VIEW: clean_page_views,
    CLICK: clean_clicks,
    SEARCH: clean_searches,
    PRODUCT_VIEW: clean_product_views,
    CART_EVENT: clean_cart_events,
}


def _filter_complete_events(raw: DataFrame, event_type: str) -> DataFrame:
    return drop_incomplete(filter_by_type(raw, event_type), CRITICAL_FIELDS[event_type])


def _normalize_and_dedup(
    raw: DataFrame, event_type: str, text_column: str
) -> DataFrame:
    return dedup_events(
        normalize_text(
            cast_events(_filter_complete_events(raw, event_type)), lower=[text_column]
        )
    )
