"""Input table schemas and readers. Each table is a file or directory named `<name>.parquet` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_BAND_COLUMNS_DDL = (
    "annual int, per_capita int, population int, rain int, irrigation int, shortage int"
)

SCHEMAS = {
    "water_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "water_reports": (
        "report_id bigint, entity string, annual string, per_capita string, population string, "
        "reported_at timestamp, received_at timestamp"
    ),
    "water_use": (
        "row_id bigint, entity string, annual bigint, per_capita bigint, population bigint, capacity bigint, "
        "basin_id bigint, peer_group int, shortage int"
    ),
    "water_facts": "fact_id bigint, entity string, fact_name string, amount bigint, asserted_at timestamp",
    "shortage_forecasts": (
        "forecast_id bigint, model_name string, row_id bigint, actual int, predicted int, issued_at timestamp"
    ),
    "allocation_requests": (
        "request_id bigint, problem_id bigint, entity string, use_domain array<int>, supply_domain array<int>, "
        "min_use int, overuse_weight int, underuse_weight int"
    ),
    "allocation_proposals": "proposal_id bigint, plan_id bigint, request_id bigint, use_units int, supply_units int",
    "band_surveys": f"survey_id bigint, {_BAND_COLUMNS_DDL}",
    "evidence_cases": f"case_id bigint, {_BAND_COLUMNS_DDL}",
    "network_edges": "edge_id bigint, network_name string, parent_node string, child_node string",
    "demand_scenarios": "scenario_id bigint, scenario_name string, factor decimal(4,2), crisis_threshold bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
