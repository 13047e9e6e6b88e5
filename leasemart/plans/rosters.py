"""Group rosters: the users eligible to claim each group's tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from leasemart.functions.labels import person_name
from leasemart.functions.statuses import is_senior_in_mall_team
from leasemart.sources.crm import Crm, read_crm
from leasemart.storage.store import publish_table

GROUP_COLUMNS = ("group_name", "code", "type")
MEMBER_COLUMNS = ("user_id", "username", "full_name", "role", "last_active_date")


def get_memberships(crm: Crm) -> DataFrame:
    """Return one row per user and access record. A user without access keeps one row."""
    return crm.users.join(crm.access, "user_id", "left")


def join_groups_with_users(crm: Crm) -> DataFrame:
    """Return one row per group and access record of an existing user. A group without any keeps one row."""
    return crm.groups.join(get_memberships(crm), "group_id", "left")


def exclude_senior_managers(entries: DataFrame) -> DataFrame:
    """Exclude senior managers from mall teams. Entries with a null role or type are kept."""
    return entries.filter(~is_senior_in_mall_team())


def build_roster_entries(crm: Crm) -> DataFrame:
    """Return one row per group and eligible membership, including duplicate memberships.

    An empty group keeps one row with a null user. A group has no roster, and so no row, if its name, code or type is
    null or if all its members are excluded.
    """
    return exclude_senior_managers(
        join_groups_with_users(crm).dropna(subset=GROUP_COLUMNS)
    )


def build_assignment_rows(crm: Crm) -> DataFrame:
    """For each group with a roster, return one row per `member` for unclaimed tasks and a null-member row for the rest."""
    group_cols = [col("group_id").alias("assigned_group"), *GROUP_COLUMNS]
    entries = build_roster_entries(crm)
    unclaimed_rows = entries.select(
        *group_cols, lit(True).alias("is_unclaimed"), col("user_id").alias("member")
    )
    claimed_rows = entries.select(
        *group_cols, lit(False).alias("is_unclaimed")
    ).distinct()
    return unclaimed_rows.unionByName(claimed_rows, allowMissingColumns=True)


def get_distinct_members(crm: Crm) -> DataFrame:
    """Return each group's distinct members with their last active date."""
    entries = build_roster_entries(crm).filter(isnotnull("user_id"))
    return entries.select("group_id", "user_id", "last_active_date").distinct()


def build_roster_lists(crm: Crm) -> DataFrame:
    """Return one row per group, with its members in five parallel arrays sorted by user id. Nulls are preserved."""
    return (
        build_roster_entries(crm)
        .withColumn("full_name", person_name())
        .groupBy("group_id", *GROUP_COLUMNS)
        .agg(sort_array(collect_list(struct(*MEMBER_COLUMNS))).alias("members"))
        .select(
            "group_id",
            *GROUP_COLUMNS,
            *(col(f"members.{name}").alias(name) for name in MEMBER_COLUMNS),
        )
    )


def group_rosters(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one roster per group to the `rosters` table and return their members, numbered in user id order."""
    rosters = publish_table(
        "rosters", build_roster_lists(read_crm(spark, source_dir)), output_dir
    )
    members = posexplode(arrays_zip(*MEMBER_COLUMNS)).alias("position", "member")
    return rosters.select("group_id", *GROUP_COLUMNS, members).select(
        "group_id", (col("position") + 1).alias("member_no"), *GROUP_COLUMNS, "member.*"
    )
