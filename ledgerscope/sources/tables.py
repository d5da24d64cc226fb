"""The star schema: two facts and four dimensions, read from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MODEL_TABLES = ["dim_date", "dim_department", "dim_category", "dim_region", "fact_budget", "fact_actuals"]

ACTUAL_COLUMNS = ["actual_id", "date", "department_id", "category_id", "region_id", "account_type", "actual_amount"]
BUDGET_COLUMNS = ["budget_id", "month_start_date", "department_id", "category_id", "region_id", "account_type",
                  "budget_amount"]


# Declared schemas of the model tables; reading with them skips schema inference from file footers.
MODEL_SCHEMAS = {
    "dim_date": "date date, date_key int, year int, quarter string, month_number int, month_name string, "
                "year_month string, month_start_date date, day_of_month int, day_name string, is_weekend int",
    "dim_department": "department_id bigint, department_name string, department_group string",
    "dim_category": "category_id bigint, category_name string, account_type string, category_group string",
    "dim_region": "region_id bigint, region_name string, region_weight decimal(4,2)",
    "fact_budget": "budget_id bigint, month_start_date date, department_id bigint, category_id bigint, "
                   "region_id bigint, account_type string, budget_amount decimal(18,2)",
    "fact_actuals": "actual_id bigint, date date, department_id bigint, category_id bigint, region_id bigint, "
                    "account_type string, actual_amount decimal(18,2)",
    "actuals_landing": "source_file string, line_number bigint, loaded_at timestamp_ntz, actual_id string, "
                       "date string, department_id string, category_id string, region_id string, "
                       "account_type string, actual_amount string",
    "budget_landing": "source_file string, line_number bigint, loaded_at timestamp_ntz, budget_id string, "
                      "month_start_date string, department_id string, category_id string, region_id string, "
                      "account_type string, budget_amount string",
    "upload_delivery": "source_file string, loaded_at timestamp_ntz, line_number bigint, actual_id string, "
                       "date string, department_id string, category_id string, region_id string, "
                       "account_type string, actual_amount string",
    "plan_driver": "category_id bigint, monthly_base decimal(18,2), annual_growth decimal(6,4), base_year int, "
                   "scenario_factor decimal(6,4)",
    "plan_seasonality": "category_id bigint, month_number int, factor decimal(4,2)",
    "plan_assignment": "department_id bigint, category_id bigint, department_weight decimal(4,2), "
                       "region_weight_override decimal(4,2)",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a model folder, stored as ``<folder>/<name>.parquet``, with its declared schema."""
    reader = spark.read
    if name in MODEL_SCHEMAS:
        reader = reader.schema(MODEL_SCHEMAS[name])
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))


class Ledger:
    """The reporting model: facts and dimensions as lazy DataFrames.

    Tables given as DataFrames are used as they are; tables of a folder are
    read on first use, so a query touching two tables never lists the others.
    """

    FIELDS = {"actuals": "fact_actuals", "budget": "fact_budget", "calendar": "dim_date",
              "departments": "dim_department", "categories": "dim_category", "regions": "dim_region"}

    def __init__(self, actuals: DataFrame | None = None, budget: DataFrame | None = None,
                 calendar: DataFrame | None = None, departments: DataFrame | None = None,
                 categories: DataFrame | None = None, regions: DataFrame | None = None,
                 source: tuple[SparkSession, str] | None = None):
        self._tables = {"actuals": actuals, "budget": budget, "calendar": calendar, "departments": departments,
                        "categories": categories, "regions": regions}
        self._source = source

    def _get(self, field: str) -> DataFrame:
        if self._tables[field] is None:
            if self._source is None:
                raise ValueError(f"no {field} table")
            spark, folder = self._source
            self._tables[field] = read_table(spark, folder, self.FIELDS[field])
        return self._tables[field]

    actuals = property(lambda self: self._get("actuals"))
    budget = property(lambda self: self._get("budget"))
    calendar = property(lambda self: self._get("calendar"))
    departments = property(lambda self: self._get("departments"))
    categories = property(lambda self: self._get("categories"))
    regions = property(lambda self: self._get("regions"))

    def replace(self, **changes: DataFrame) -> "Ledger":
        tables = {f: changes.get(f, self._tables[f]) for f in self.FIELDS}
        return Ledger(**tables, source=self._source)

    def tables(self) -> dict[str, DataFrame]:
        return {table: self._get(field) for field, table in self.FIELDS.items()}


def load_ledger(spark: SparkSession, folder: str) -> Ledger:
    """The six model tables of a folder, each read when first used."""
    return Ledger(source=(spark, folder))
