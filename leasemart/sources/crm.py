"""Source-agnostic access to the CRM tables as DataFrames."""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from leasemart.schemas import INPUT_SCHEMAS


class Crm:
    """The ten CRM tables, each loaded lazily on first access.

    `table` returns a table with its source column names. The properties rename columns shared by several tables, so
    that names stay unambiguous after joins and foreign keys have the same names as the primary keys they reference.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Crm":
        """Create a CRM from DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    def replacing(self, tables: Mapping[str, DataFrame]) -> "Crm":
        """Return a copy of this CRM with the given tables replaced."""
        return Crm(lambda name: tables[name] if name in tables else self.table(name))

    @property
    def leads(self) -> DataFrame:
        """Enquiries for retail space."""
        return self._renamed(
            "leads",
            id="lead_id",
            user_id="lead_user_id",
            created_at="lead_created_at",
            updated_at="lead_updated_at",
        )

    @property
    def deals(self) -> DataFrame:
        """Lease negotiations, each belonging to one lead."""
        return self._renamed(
            "deals",
            id="deal_id",
            user_id="deal_user_id",
            code="deal_code",
            loi_reference="deal_loi_reference",
            created_at="deal_created_at",
            updated_at="deal_updated_at",
        )

    @property
    def tasks(self) -> DataFrame:
        """Deal tasks. `deal_task_id` identifies the task; `task_id` identifies its workflow step."""
        return self._renamed(
            "deal_tasks",
            id="deal_task_id",
            group_id="assigned_group",
            due_date="task_due_date",
            status="deal_task_status",
            created_at="task_created_at",
            updated_at="task_updated_at",
        )

    @property
    def comments(self) -> DataFrame:
        """Comments on a task, or on the deal itself when `deal_task_id` is null. `user_id` is the author."""
        return self._renamed(
            "deal_comments",
            id="comment_id",
            status="comment_status",
            created_at="comment_created_at",
        )

    @property
    def areas(self) -> DataFrame:
        """Locations requested by leads."""
        return self._renamed("areas", id="area_id", province="area_province")

    @property
    def area_deals(self) -> DataFrame:
        """Bridge table between areas and deals. May contain duplicates."""
        return self.table("area_deals")

    @property
    def malls(self) -> DataFrame:
        """Shopping centres. `code` is the join key to the mall's team."""
        return self._renamed(
            "malls",
            id="mall_id",
            name="mall_name",
            type="mall_type",
            region="mall_region",
            district="mall_district",
            province="mall_province",
        )

    @property
    def groups(self) -> DataFrame:
        """Teams of employees."""
        return self._renamed("staff_groups", id="group_id", name="group_name")

    @property
    def users(self) -> DataFrame:
        """Employees."""
        return self._renamed("staff_users", id="user_id", created_at="user_created_at")

    @property
    def access(self) -> DataFrame:
        """Employee team memberships. May contain duplicates."""
        return self._renamed("user_access", id="access_id")

    def _renamed(self, table: str, /, **column_mapping: str) -> DataFrame:
        return self.table(table).withColumnsRenamed(column_mapping)


def table_path(source_dir: str, name: str) -> str:
    """Return the path of a table in an extract, either a single Parquet file or a directory of Parquet files."""
    return f"{source_dir}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table from an extract using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_crm(spark: SparkSession, source_dir: str) -> Crm:
    """Read the CRM from a Parquet extract."""
    return Crm(partial(read_table, spark, source_dir))
