"""Adapter config files: validation, key repair and setting extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedata.functions import adapter_config as A
from tunedata.operators.timeline import with_previous


def with_parsed(configs: DataFrame) -> DataFrame:
    """Add ``_v`` (parsed VARIANT) and ``reason`` (null for a valid object)."""
    return configs.withColumn("_v", A.parse_config("config_json")).withColumn(
        "reason", A.invalid_reason("config_json", "_v")
    )


def invalid_configs(configs: DataFrame) -> DataFrame:
    """Rows whose text is not a JSON object, with ``reason`` null / malformed / not_object."""
    return with_parsed(configs).filter(F.col("reason").isNotNull()).drop("_v")


def valid_configs(configs: DataFrame) -> DataFrame:
    """Rows that parse as a JSON object, with their main adapter settings."""
    v = F.col("_v")
    return (
        with_parsed(configs)
        .filter(F.col("reason").isNull())
        .withColumns(
            {
                "r": A.int_field(v, "r"),
                "lora_alpha": A.int_field(v, "lora_alpha"),
                "target_modules": A.string_array_field(v, "target_modules"),
                "base_model": A.string_field(v, "base_model_name_or_path"),
            }
        )
    )


def repaired_configs(configs: DataFrame) -> DataFrame:
    """Valid objects without the unsupported top-level keys: ``fixed_json`` and ``dropped``."""
    v = F.col("_v")
    return (
        with_parsed(configs)
        .filter(F.col("reason").isNull())
        .withColumn("fixed_json", A.repaired_json(v))
        .withColumn("dropped", A.dropped_count(v))
        .drop("_v", "reason")
    )


def setting_changes(configs: DataFrame) -> DataFrame:
    """Every top-level setting that differs between a valid config and the one before it in its run."""
    valid = with_parsed(configs).filter(F.col("reason").isNull())
    texts = valid.select("config_id", A.setting_texts("_v").alias("settings"))
    steps = with_previous(valid.select("config_id", "run_name", "written_at"), "run_name", "written_at", "config_id", "previous")
    pairs = steps.join(texts.withColumnRenamed("settings", "new"), "config_id").join(
        texts.select(F.col("config_id").alias("previous"), F.col("settings").alias("old")), "previous"
    )
    names = F.array_union(F.map_keys("old"), F.map_keys("new"))
    values = pairs.select("config_id", "run_name", "old", "new", F.explode(names).alias("setting")).select(
        "config_id", "setting", "run_name",
        F.try_element_at("old", "setting").alias("old_value"), F.try_element_at("new", "setting").alias("new_value"),
    )
    change = (
        F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed")
        .when(A.comparable("old_value") != A.comparable("new_value"), "changed")
    )
    return values.select("config_id", "setting", "run_name", change.alias("change"), "old_value", "new_value").filter(
        F.col("change").isNotNull()
    )
