"""Mart definitions used by the jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from leasemart.plans.activity import TASK_DURATION_COLUMNS
from leasemart.plans.deals import DEAL_DURATION_COLUMNS, DEAL_KEY
from leasemart.plans.lead_insight import build_lead_insight
from leasemart.plans.user_performance import build_user_performance, staffed_activity
from leasemart.schemas import LEAD_INSIGHT_SCHEMA, USER_PERFORMANCE_SCHEMA
from leasemart.sources.crm import Crm


@dataclass(frozen=True)
class Mart:
    """Definition of a reporting table.

    `build` computes its rows. `build_for_load` returns the same rows with all columns of `row_order`, the sort key used
    to number the stored rows. `build_for_sorting` also range-partitions them by that key. A merge replaces all rows
    that share a `patch_key` together. `hours` lists the response time columns and `inputs` the source tables.
    """

    name: str
    schema: StructType
    build: Callable[[Crm], DataFrame]
    build_for_load: Callable[[Crm], DataFrame]
    build_for_sorting: Callable[[Crm], DataFrame]
    row_order: tuple[str, ...]
    patch_key: tuple[str, ...]
    hours: tuple[str, ...]
    inputs: tuple[str, ...]


LEAD_INSIGHT = Mart(
    name="lead_insight",
    schema=LEAD_INSIGHT_SCHEMA,
    build=build_lead_insight,
    build_for_load=build_lead_insight,
    build_for_sorting=partial(build_lead_insight, for_sorting=True),
    row_order=DEAL_KEY,
    patch_key=DEAL_KEY,
    hours=DEAL_DURATION_COLUMNS,
    inputs=(
        "leads",
        "deals",
        "deal_tasks",
        "deal_comments",
        "areas",
        "area_deals",
        "malls",
    ),
)

USER_PERFORMANCE = Mart(
    name="user_performance",
    schema=USER_PERFORMANCE_SCHEMA,
    build=build_user_performance,
    build_for_load=staffed_activity,
    build_for_sorting=partial(staffed_activity, for_sorting=True),
    row_order=(*DEAL_KEY, "deal_comment_id", "mall_id", "deal_comment_user_id"),
    patch_key=(*DEAL_KEY, "deal_comment_id"),
    hours=TASK_DURATION_COLUMNS,
    inputs=(
        "leads",
        "deals",
        "deal_tasks",
        "deal_comments",
        "user_access",
        "staff_groups",
        "staff_users",
        "malls",
    ),
)

MARTS = (LEAD_INSIGHT, USER_PERFORMANCE)
