"""Publishing tables and reporting views for SQL clients.

Stored tables are registered as views over their Parquet folders, and the
reporting views as SQL over those, in one catalog schema. A rebuild writes
a new version beside the old one. All views read the version that one small view
names, so a reader sees either the old or the new publication, never a mix.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")


def publish_version(spark: SparkSession, schema: str, version: str) -> None:
    """Make a version the one that all published views read."""
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.current_version AS SELECT '{version}' AS version")


def publish_parquet(spark: SparkSession, schema: str, name: str, path: str, columns: list[str]) -> None:
    """Register ``schema.name`` as a view over the current version of a Parquet folder partitioned by version."""
    escaped = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT {', '.join(columns)} FROM parquet.`{escaped}` "
              f"WHERE version = (SELECT version FROM {schema}.current_version)")


def publish_sql(spark: SparkSession, schema: str, name: str, body: str, relations: dict[str, str]) -> None:
    """Register (or replace) ``schema.name`` as a SQL view; ``relations`` maps names in ``body`` to views."""
    with_clause = ", ".join(f"{alias} AS (SELECT * FROM {schema}.{target})" for alias, target in relations.items())
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS WITH {with_clause} {body}")


def schema_location(root: str) -> str:
    return os.path.join(root, "catalog")
