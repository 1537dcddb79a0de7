"""Mappings from published table names to the analyses that produce them.

The wide and typed sets share table names but use different cleaning steps and different
definitions of bounce rate, funnel and product gap. Their results are not expected to match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from footfall.analytics import engagement, funnels, paths, products
from footfall.operators.cleaners import scale_events
from footfall.operators.cleaning import add_event_date, drop_incomplete, filter_by_type
from footfall.schema import CART_EVENT, PAGE_VIEW, PRODUCT_VIEW


def wide_metrics(filled_events: DataFrame) -> dict[str, DataFrame]:
    """Build plans for the seven wide-profile tables from the output of ``fill_events``."""
    anomalies = engagement.dwell_anomalies(
        filter_by_type(scale_events(filled_events), PAGE_VIEW)
    )
    return {**_wide_aggregates(filled_events, by=()), "anomalies": anomalies}


def daily_metrics(filled_events: DataFrame) -> dict[str, DataFrame]:
    """Build plans for the six wide-profile aggregate tables, grouped by ``event_date``.

    ``bounce_rate`` and ``top_paths`` attribute an entire session to its start date.
    """
    dated_events = add_event_date(drop_incomplete(filled_events, ["timestamp"]))
    return _wide_aggregates(dated_events, by=["event_date"])


def _wide_aggregates(events: DataFrame, by: Sequence[str]) -> dict[str, DataFrame]:
    page_views = filter_by_type(events, PAGE_VIEW)
    return {
        "top_pages": engagement.top_pages(page_views, by=by),
        "bounce_rate": engagement.bounce_rate_by_entry(page_views, by),
        "funnel": funnels.funnel_by_event_type(events, by),
        "product_perf": products.product_gap_by_id(events, by),
        "top_paths": paths.top_paths(page_views, by=by),
        "device_country": engagement.device_country(page_views, by),
    }


def typed_metrics(cleaned: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build plans for the six typed-profile tables from cleaned tables keyed by event type."""
    page_views = cleaned[PAGE_VIEW]
    return {
        "top_pages": engagement.top_pages(page_views),
        "bounce_rate": engagement.bounce_rate_by_page_type(page_views),
        "funnel": funnels.count_users_by_stage(
            {stage: cleaned[stage] for stage in funnels.FUNNEL_STAGES}
        ),
        "product_perf": products.product_gap_by_name(
            cleaned[PRODUCT_VIEW], cleaned[CART_EVENT]
        ),
        "top_paths": paths.top_paths(page_views),
        "device_country": engagement.device_country(page_views),
    }
