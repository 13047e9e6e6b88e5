"""CRM status constants and predicates. Matching is exact: `Win` and `contacted ` count as different statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from leasemart.functions.columns import is_true

# Comment statuses.
CONTACTED, WIN, LOSE = "contacted", "win", "lose"

# A task's `deal_task_status` until it is claimed.
NEW = "new"

# Task workflow statuses (`task_status`).
ACTIVE = "active"
COMPLETED = "completed"
TRANSFER = "transfer"
EXPIRED = "expired"

# Roles that can view a mall team but do not work its queue, and the group type for mall teams.
SENIOR_ROLES = ("hq_manager", "area_manager", "region_manager")
MALL_TEAM = "mall"


def has_comment_status(*statuses: str) -> Column:
    """Check whether the comment has one of the given statuses."""
    return col("comment_status").isin(*statuses)


def has_task_status(*statuses: str) -> Column:
    """Check whether the task has one of the given workflow statuses."""
    return col("task_status").isin(*statuses)


def is_contact() -> Column:
    """Check whether the comment records that the tenant was contacted."""
    return has_comment_status(CONTACTED)


def is_closing() -> Column:
    """Check whether the comment closes its deal as won or lost."""
    return has_comment_status(WIN, LOSE)


def is_handed_off() -> Column:
    """Check whether the task was transferred or expired before its group completed it."""
    return has_task_status(TRANSFER, EXPIRED)


def is_unclaimed() -> Column:
    """Check whether the task is active and not yet claimed by a group member. Never returns null."""
    return is_true((col("deal_task_status") == NEW) & has_task_status(ACTIVE))


def is_senior_in_mall_team() -> Column:
    """Check whether the membership belongs to a senior manager in a mall team. Never returns null."""
    return is_true(col("role").isin(*SENIOR_ROLES) & (col("type") == MALL_TEAM))


def activity_time(comment_time: str) -> Column:
    """Return the comment timestamp, falling back to the task's transfer timestamp."""
    return coalesce(
        comment_time, when(has_task_status(TRANSFER), col("task_updated_at"))
    )


def outcome_status(is_won: Column) -> Column:
    """Map a boolean won/lost flag to its closing status."""
    return when(is_won, WIN).when(~is_won, LOSE)
