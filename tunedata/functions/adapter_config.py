"""Parsing and repairing adapter config JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunedata.functions.text import _col

# Keys that newer adapter libraries write but older loaders reject; they are
# removed from the top level of a config when repairing it.
UNSUPPORTED_KEYS = ["corda_config", "eva_config"]

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_config(j: Column | str) -> Column:
    """VARIANT of the JSON text, null when the text is null or not one whole JSON value.

    The parser stops after the first value, so the text is also parsed inside an
    object that goes on after it; anything behind the value breaks that object or
    adds a key to it.
    """
    j = _col(j)
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), j, F.lit(',"end":0}')))
    keys = F.map_keys(F.try_variant_get(wrapped, "$", "map<string,variant>"))
    return F.when(F.size(keys) == 2, F.try_parse_json(j))


def json_kind(v: Column | str) -> Column:
    """Top-level JSON kind of a parsed value: OBJECT, ARRAY, STRING, BIGINT, ..."""
    return F.regexp_extract(F.schema_of_variant(_col(v)), r"^([A-Z]+)", 1)


def is_object(v: Column | str) -> Column:
    return F.coalesce(json_kind(v) == "OBJECT", F.lit(False))


def invalid_reason(j: Column | str, v: Column | str) -> Column:
    """``null``, ``malformed`` or ``not_object`` for text ``j``, parsed as ``v``, that is no JSON object, else null."""
    return (
        F.when(_col(j).isNull(), F.lit("null"))
        .when(_col(v).isNull(), F.lit("malformed"))
        .when(~is_object(v), F.lit("not_object"))
    )


def top_level(v: Column | str) -> Column:
    """The object's top-level entries as ``map<string, variant>``."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def field(v: Column | str, key: str) -> Column:
    """The VARIANT value of a top-level key, null when absent."""
    return F.try_element_at(top_level(v), F.lit(key))


def int_field(v: Column | str, key: str) -> Column:
    """A top-level integer value, null when absent or of another JSON type."""
    x = field(v, key)
    return F.when(json_kind(x).isin(_INTEGER_TYPES), F.try_variant_get(x, "$", "int"))


def string_field(v: Column | str, key: str) -> Column:
    """A top-level string value, null when absent or of another JSON type."""
    x = field(v, key)
    return F.when(json_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def string_array_field(v: Column | str, key: str) -> Column:
    """A top-level array of strings in stored order, null when absent or not such an array."""
    x = field(v, key)
    strings = F.forall(F.try_variant_get(x, "$", "array<variant>"), lambda e: json_kind(e) == "STRING")
    return F.when((json_kind(x) == "ARRAY") & strings, F.try_variant_get(x, "$", "array<string>"))


def drop_keys(v: Column | str, keys: list[str] = UNSUPPORTED_KEYS) -> Column:
    """The object's top-level map without ``keys`` (removed even when their value is null)."""
    return F.map_filter(top_level(v), lambda k, _: ~k.isin(keys))


def dropped_count(v: Column | str, keys: list[str] = UNSUPPORTED_KEYS) -> Column:
    """How many of ``keys`` the object has at its top level."""
    m = top_level(v)
    return F.size(F.filter(F.map_keys(m), lambda k: k.isin(keys))).cast("int")


def repaired_json(v: Column | str, keys: list[str] = UNSUPPORTED_KEYS) -> Column:
    """JSON text of the object without ``keys``; nested keys of those names stay."""
    return F.to_json(drop_keys(v, keys))


def setting_texts(v: Column | str) -> Column:
    """The object's top-level entries as ``map<string, string>`` of JSON texts; a JSON null is the text ``null``."""
    return F.transform_values(top_level(v), lambda _, value: F.to_json(value))


def _plain_number(n: Column) -> Column:
    """A JSON number as its digits and the place of its point, equal for all spellings of a value."""
    whole = F.regexp_extract(n, r"^-?([0-9]+)", 1)
    digits = F.concat(whole, F.regexp_extract(n, r"\.([0-9]+)", 1))
    power = F.coalesce(F.regexp_extract(n, r"[eE]\+?(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    significant = F.regexp_replace(digits, "^0+", "")
    point = power + F.length(whole) - F.length(digits) + F.length(significant)
    sign = F.when(F.startswith(n, F.lit("-")), "-").otherwise("")
    return F.when(significant == "", "0").otherwise(
        F.concat(sign, F.regexp_replace(significant, "0+$", ""), F.lit("e"), point.cast("string"))
    )


def comparable(json_text: Column | str) -> Column:
    """Text that is equal for equal values, given JSON text with sorted keys and no spacing.

    Numbers are the only part of such text with several spellings (``8``, ``8.0``, ``1e-4``).
    """
    strings, numbers, others = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', r"-?[0-9][0-9.eE+-]*+", r'[^"0-9-]++'
    parts = F.regexp_extract_all(_col(json_text), F.lit(f"{strings}|{numbers}|{others}"), F.lit(0))
    return F.array_join(F.transform(parts, lambda p: F.when(p.rlike("^-?[0-9]"), _plain_number(p)).otherwise(p)), "")
