"""Adapter config files written by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedata.operators import adapters as AD
from tunedata.sources.tables import KeyedTable, read_table, workspace, write_table


def _configs(spark, folder):
    return read_table(spark, folder, "adapter_configs")


def invalid_adapter_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Config rows that are not JSON objects, with the reason."""
    return AD.invalid_configs(_configs(spark, folder)).select("config_id", "run_name", "reason")


def latest_config_per_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upsert each run's most recent valid config, with its rank, scaling, modules and base model."""
    out_dir = out_dir or workspace(spark, "latest_config_per_run")
    v = AD.valid_configs(_configs(spark, folder)).select(
        "run_name", "config_id", "r", "lora_alpha", "target_modules", "base_model", "written_at"
    )
    table = KeyedTable(spark, f"{out_dir}/runs", ["run_name"], ["written_at", "config_id"])
    table.merge(v)
    return table.current()


def adapter_settings_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Valid config and run counts per (rank, scaling, target modules)."""
    v = AD.valid_configs(_configs(spark, folder))
    v = v.withColumn("modules", F.array_join("target_modules", ","))
    return v.groupBy("r", "lora_alpha", "modules").agg(
        F.count(F.lit(1)).alias("configs"), F.count_distinct("run_name").alias("runs")
    )


def repair_adapter_configs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Remove the unsupported keys from valid configs and quarantine the invalid ones.

    Writes ``quarantine`` (config_id, run_name, reason) and ``repaired`` (each
    original row with ``fixed_json`` beside ``config_json``) and returns
    ``config_id, fixed_json, dropped``.
    """
    out_dir = out_dir or workspace(spark, "repair_adapter_configs")
    parsed = AD.with_parsed(_configs(spark, folder))
    write_table(
        parsed.filter(F.col("reason").isNotNull()).select("config_id", "run_name", "reason"),
        f"{out_dir}/quarantine",
    )
    fixed = write_table(AD.repaired_configs(_configs(spark, folder)), f"{out_dir}/repaired")
    return fixed.select("config_id", "fixed_json", "dropped")


def config_changes_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Which settings were added, removed or changed from one config of a training run to the next."""
    return AD.setting_changes(_configs(spark, folder))
