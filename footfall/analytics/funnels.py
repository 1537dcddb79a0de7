"""Conversion funnels: user and session counts at each stage leading to a purchase."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.text import lower_label
from footfall.operators.cleaning import filter_by_type, timed
from footfall.operators.ordered import with_slice
from footfall.operators.sequences import collect_sorted
from footfall.schema import CART_EVENT, PAGE_VIEW, PRODUCT_VIEW

FUNNEL_STAGES = (PAGE_VIEW, PRODUCT_VIEW, CART_EVENT)


def funnel_by_event_type(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct non-null users per event type, regardless of event order."""
    return events.groupBy(*by, "event_type").agg(
        F.countDistinct("user_id").alias("users")
    )


def count_users_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct users per stage. Null counts as one user; an empty stage returns 0."""
    counts = (
        events.select("user_id").distinct().agg(F.lit(stage), F.count("*"))
        for stage, events in stages.items()
    )
    return reduce(DataFrame.union, counts).toDF("stage", "users")


def checkout_funnel(raw: DataFrame) -> DataFrame:
    """Count the sessions that go from page view to product view to cart add to checkout."""
    event_type = F.col("event_type")
    steps = {
        "page_view": event_type == PAGE_VIEW,
        "product_view": event_type == PRODUCT_VIEW,
        "cart_add": (event_type == CART_EVENT) & (lower_label("action") == "add"),
        "checkout": (event_type == PAGE_VIEW)
        & (lower_label("page_type") == "checkout"),
    }
    return ordered_funnel(
        timed(filter_by_type(raw, *FUNNEL_STAGES), "session_id"), steps
    )


def ordered_funnel(events: DataFrame, steps: Mapping[str, Column]) -> DataFrame:
    """Count the sessions that match the conditions in ``steps`` in order.

    A session reaches a step at its earliest matching event at or after the previous step.
    ``conversion`` is the conversion rate from the previous step.
    """
    steps_reached = _count_steps_reached(events, list(steps.values()))
    session_counts = [
        F.count_if(F.col("reached") > index) for index in range(len(steps))
    ]
    rows = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(stage).alias("stage"),
            count.alias("sessions"),
            F.try_divide(count, previous_count).alias("conversion"),
        )
        for step, (stage, count, previous_count) in enumerate(
            zip(steps, session_counts, [F.lit(0), *session_counts]), start=1
        )
    ]
    return steps_reached.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _count_steps_reached(events: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Return the number of funnel steps each session completed, as ``reached``.

    Each time slice produces a small state transition table that maps steps completed before the
    slice to steps completed after it. Each session's tables are then applied in slice order.
    """
    num_steps = len(conditions)
    step_flags = events.select(
        "session_id",
        "timestamp",
        *(
            condition.alias(f"meets_{step}")
            for step, condition in enumerate(conditions)
        ),
    ).distinct()
    step_flags = with_slice(step_flags, "slice", ["session_id"])

    slice_window = Window.partitionBy("session_id", "slice")

    def get_step_timestamp(step: int, start: int) -> Column:
        """Return when ``step`` is reached in the slice, if ``start`` is the next step on entry."""
        eligible = F.col(f"meets_{step}")
        if step > start:
            eligible &= F.col("timestamp") >= F.col(f"at_{start}_{step - 1}")
        return F.min(F.when(eligible, F.col("timestamp"))).over(slice_window)

    for offset in range(num_steps):
        step_flags = step_flags.withColumns(
            {
                f"at_{start}_{start + offset}": get_step_timestamp(
                    start + offset, start
                )
                for start in range(num_steps - offset)
            }
        )

    def count_completed_steps(start: int) -> Column:
        timestamps = (F.col(f"at_{start}_{step}") for step in range(start, num_steps))
        return sum((ts.isNotNull().cast("int") for ts in timestamps), F.lit(start))

    progress = F.array(
        *(count_completed_steps(start) for start in range(num_steps + 1))
    )
    transition_tables = collect_sorted("progress", ["slice"])
    steps_reached = F.aggregate(
        transition_tables, F.lit(0), lambda acc, table: table[acc]
    )
    return (
        step_flags.select("session_id", "slice", progress.alias("progress"))
        .distinct()
        .groupBy("session_id")
        .agg(steps_reached.alias("reached"))
    )
