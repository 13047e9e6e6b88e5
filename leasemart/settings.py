"""Per-environment configuration of the CRM source and mart targets, loaded from a JSON file.

Secrets are referenced by environment variable name rather than stored in the file. See the examples in `conf/`.
"""

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from leasemart.jobs.warehouse import CatalogOutlet, DatabaseOutlet, Outlet, Warehouse
from leasemart.sources.crm import Crm
from leasemart.sources.database import Database, read_database_crm
from leasemart.sources.validation import read_checked_crm


@dataclass(frozen=True)
class Settings:
    """Settings for the source (extract or database) and target (directory, served through a database or catalog)."""

    target_dir: str
    source_dir: str | None = None
    source_database: Database | None = None
    target_database: Database | None = None
    target_catalog_schema: str | None = None
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.source_dir is None) == (self.source_database is None):
            raise ValueError(
                "settings need exactly one of source_dir and source_database"
            )

    def open_source(self, spark: SparkSession) -> Crm:
        """Read the current CRM data from the configured source."""
        if self.source_database:
            return read_database_crm(spark, self.source_database)
        return read_checked_crm(spark, self.source_dir)

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        """Open the mart warehouse with the configured sinks."""
        sinks: list[Outlet] = []
        if self.target_catalog_schema:
            sinks.append(CatalogOutlet(self.target_catalog_schema))
        if self.target_database:
            sinks.append(DatabaseOutlet(self.target_database))
        return Warehouse(spark, self.target_dir, sinks)


def load_settings(path: str) -> Settings:
    """Load settings from a JSON file, rejecting unknown keys."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    databases = {
        key: _parse_database_settings(**config[key])
        for key in ("source_database", "target_database")
        if key in config
    }
    return Settings(**{**config, **databases})


def _parse_database_settings(
    url: str,
    properties: Mapping[str, str] | None = None,
    secrets: Mapping[str, str] | None = None,
    **options: int,
) -> Database:
    missing_env_vars = sorted(
        env_var for env_var in (secrets or {}).values() if env_var not in os.environ
    )
    if missing_env_vars:
        raise ValueError(f"set the environment variables {', '.join(missing_env_vars)}")
    resolved_secrets = {
        key: os.environ[env_var] for key, env_var in (secrets or {}).items()
    }
    return Database(url, {**(properties or {}), **resolved_secrets}, **options)
