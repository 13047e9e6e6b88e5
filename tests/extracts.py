"""Builders for small test extracts. All names, locations and comments are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from leasemart.schemas import INPUT_SCHEMAS

NEW_YEAR = datetime(2024, 1, 1)


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 00:00 on Monday, 1 January 2024."""
    return NEW_YEAR + timedelta(hours=hours)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples. Omitted columns are written as null."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the table's input schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name])),
        path,
    )


def read_rows(source_dir: str | Path, table_name: str) -> list[dict]:
    """Read one table of an extract as a list of dicts."""
    return pq.read_table(Path(source_dir) / f"{table_name}.parquet").to_pylist()


def write_extract(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables and return the directory. Tables not provided are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_rows(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def build_example_tables() -> dict[str, list[dict]]:
    """Build a three-lead dataset with one case per business rule. Its expected mart rows were computed by hand."""
    return {
        "leads": table(
            "id user_id store_format source created_at",
            (1, None, "hypermarket", "tenant", at(0)),
            (2, 7, "cpfm", "web", at(24)),
            (3, 7, "kiosk", "NaN", at(48)),
        ),
        "deals": table(
            "id lead_id created_at",
            (10, 1, at(1)),
            (30, 3, at(50)),
            (31, 3, at(60)),
            (32, 3, at(70)),
        ),
        "malls": table(
            "id code name region province",
            (1, "M1", "Plaza", "North", "B"),
            (2, "M2", "all", "South", "C"),
        ),
        "areas": table(
            "id lead_id mall_id province",
            (1, 1, 2, None),
            (2, 1, 1, "A"),
            (3, 2, 2, None),
        ),
        "area_deals": table("area_id deal_id", (1, 10), (2, 10)),
        "staff_groups": table(
            "id name code type", (1, "G1", "M1", "mall"), (2, "G2", "M2", "mall")
        ),
        "staff_users": table(
            "id first_name last_name role last_active_date",
            (7, "Ann", "Lee", "staff", date(2024, 1, 5)),
            (8, "Bo", None, None, None),
            (9, "Cy", "Fox", "hq_manager", date(2024, 1, 6)),
        ),
        "user_access": table(
            "id user_id group_id", (1, 7, 1), (2, 8, 1), (3, 9, 1), (4, 9, 2)
        ),
        "deal_tasks": table(
            "id deal_id group_id task_id status task_status created_at updated_at",
            (100, 10, 1, 1, "done", "transfer", at(1), at(3)),
            (101, 10, 1, 2, "done", "active", at(3), at(9)),
            (300, 30, 1, 1, "new", "expired", at(50), at(52)),
            (301, 30, 1, 3, "new", "active", at(52), at(52)),
            (310, 31, 2, 1, "done", "expired", at(61), at(80)),
        ),
        "deal_comments": table(
            "id deal_id deal_task_id user_id status created_at text",
            (1, 10, 101, 7, "contacted", at(5), None),
            (2, 10, 101, 8, "contacted", at(4), None),
            (3, 10, 101, 7, "win", at(8.5), "all"),
            (4, 30, 301, 9, "contacted", at(53), None),
            (5, 31, 310, 9, "lose", at(62), None),
            (6, 31, 310, 9, "win", at(65), None),
            (7, 32, None, 7, "contacted", at(72), None),
        ),
    }


class _DirtyRowGenerator:
    SIZES = {
        "malls": 8,
        "staff_groups": 9,
        "staff_users": 14,
        "user_access": 30,
        "leads": 50,
        "deals": 70,
        "areas": 80,
        "deal_tasks": 150,
        "deal_comments": 400,
    }

    # The first timestamp falls in New York's spring DST gap, and the second in its autumn DST overlap.
    MOMENTS = (
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(2024, 12, 31, 23),
        datetime(2023, 6, 1),
    )

    def __init__(self, rng: random.Random):
        self.random = rng
        self.ids = {
            table_name: sorted(rng.sample(range(-5, size * 3), size))
            for table_name, size in self.SIZES.items()
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def one_of(self, *values):
        return None if self.chance(0.1) else self.random.choice(values)

    def link(self, parent_table: str) -> int | None:
        ids = self.ids[parent_table]
        return self.one_of(
            *[ids[3]] * 3,
            *self.random.choices(ids, k=6),
            ids[-1] + self.random.randint(1, 4),
        )

    def time(self) -> datetime | None:
        minutes = self.random.choice(
            [0, 0, 10, 30, 31, 60, 90, 24 * 60, self.random.randint(-5000, 5000)]
        )
        return self.one_of(
            self.random.choice(self.MOMENTS)
            + timedelta(minutes=minutes, seconds=self.random.choice([0, 0, 7]))
        )

    def day(self) -> date | None:
        return self.one_of(
            date(2025, 1, 1)
            - timedelta(days=self.random.choice([-2, 0, 1, 7, 8, 30, 31]))
        )

    def label(self) -> str | None:
        return self.one_of(
            "all",
            "All",
            "tenant",
            "hypermarket",
            "supermarket",
            "NaN",
            "",
            "café",
            "café ",
            "al",
            "l",
        )

    def state_flows(self) -> str | None:
        entries = [
            {"state": self.one_of(1, 2, 3), "at": str(self.time())}
            for _ in range(self.random.randint(0, 4))
        ]
        return self.one_of(*[json.dumps(entries)] * 5, json.dumps(entries)[:-3])

    def row(self, table_name: str, tables: Mapping[str, list[dict]]) -> dict:
        """Generate a random row for the table, excluding its id column."""
        generators_by_type = {
            "string": self.label,
            "timestamp_ntz": self.time,
            "date": self.day,
        }
        foreign_keys = {
            "lead_id": "leads",
            "deal_id": "deals",
            "user_id": "staff_users",
            "group_id": "staff_groups",
            "mall_id": "malls",
        }
        row = {
            field.name: (
                self.link(foreign_keys[field.name])
                if field.name in foreign_keys
                else generators_by_type.get(
                    field.dataType.simpleString(), lambda: self.one_of(1, 2, 3, 4)
                )()
            )
            for field in INPUT_SCHEMAS[table_name][1:]
        }
        if table_name in ("malls", "staff_groups"):
            row |= {
                "code": self.one_of("M1", "M2", "M3", "M4", None),
                "type": self.one_of("mall", "mall", "Mall", "area"),
            }
        if table_name == "staff_users":
            row["role"] = self.one_of(
                "staff",
                "staff",
                "hq_manager",
                "area_manager",
                "region_manager",
                "HQ_Manager",
            )
        if table_name == "deals":
            row["state_flows"] = self.state_flows()
        if table_name == "deal_tasks":
            row["status"] = self.one_of("new", "new", "done", "all")
            row["task_status"] = self.one_of(
                "active",
                "active",
                "completed",
                "transfer",
                "transfer",
                "expired",
                "Transfer",
            )
        if table_name == "deal_comments":
            task = self.random.choice(
                [
                    tables["deal_tasks"][-1],
                    *self.random.choices(tables["deal_tasks"], k=2),
                ]
            )
            row["deal_task_id"] = None if self.chance(0.25) else task["id"]
            if row["deal_task_id"] is not None and self.chance(0.9):
                row["deal_id"] = task["deal_id"]
            row["status"] = self.one_of(
                "contacted", "contacted", "note", "win", "lose", "Win", "contacted "
            )
            row["text"] = self.one_of(
                "all", "NaT", "", 'said "no",\nthen \\ yes', "ทดสอบ 👍"
            )
        return row
