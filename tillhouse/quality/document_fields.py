"""Detect schema drift in the document collection by profiling field names and JSON types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import SALE_COLUMNS

_STRING_PREFIX = " "
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count documents by top-level field and JSON type.

    A missing sale column is reported as 'absent', and text that is not a JSON object as field '*'
    of type 'unreadable'. For duplicate field names, the last occurrence is used.

    Nearly all documents share a few schemas, so they are counted by schema before being exploded.
    """
    schema_counts = (
        _parse_top_level_fields(documents)
        .groupBy(
            F.map_keys("fields").alias("names"),
            F.transform(F.map_values("fields"), _infer_json_type).alias("types"),
        )
        .count()
        .withColumn("names", F.transform("names", _strip_string_prefix))
    )
    field_names = schema_counts["names"]
    present_fields = F.filter(
        F.zip_with(field_names, "types", _field_type_struct),
        lambda field, index: (
            F.array_position(F.reverse(field_names), field["field_name"])
            == F.array_size(field_names) - index
        ),
    )
    absent_fields = F.transform(
        F.array_except(F.lit(list(SALE_COLUMNS)), field_names),
        lambda name: _field_type_struct(name, "absent"),
    )
    field_types = F.coalesce(
        F.concat(present_fields, absent_fields),
        F.array(_field_type_struct("*", "unreadable")),
    )
    return (
        schema_counts.select("count", F.inline(field_types))
        .groupBy("field_name", "json_type")
        .agg(F.sum("count").alias("doc_count"))
        .withColumn("is_expected", F.col("field_name").isin(*SALE_COLUMNS))
    )


def _parse_top_level_fields(documents: DataFrame) -> DataFrame:
    """Parse each document into a ``fields`` map, or null if it is not exactly one JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array and followed by a sentinel, the only object with an unprefixed key.
    """
    wrapped_json = F.concat(
        F.lit('{"items":['),
        _prefix_json_strings(F.col("doc_json")),
        F.lit(',{"end":"here"}]}'),
    )
    parsed = F.from_json(
        wrapped_json,
        "items array<map<string, string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    is_single_object = F.expr(
        "corrupt IS NULL AND array_size(items) = 2 AND items[1]['end'] IS NOT NULL"
    )
    return (
        documents.select(parsed.alias("parsed"))
        .select("parsed.*")
        .select(F.when(is_single_object, F.get("items", 0)).alias("fields"))
    )


def _prefix_json_strings(text: Column) -> Column:
    """Prefix every JSON string, including field names, with a space.

    ``from_json`` returns every value as text, so the prefix distinguishes ``"true"`` from ``true``.
    Without escaped quotes a plain replace is enough, as spaces after closing quotes are harmless.
    """
    regex_replaced = F.regexp_replace(text, _JSON_STRING, f'"{_STRING_PREFIX}$1"')
    literal_replaced = F.replace(text, F.lit('"'), F.lit(f'"{_STRING_PREFIX}'))
    return F.when(text.contains('\\"'), regex_replaced).otherwise(literal_replaced)


def _strip_string_prefix(string: Column) -> Column:
    return F.substr(string, F.lit(len(_STRING_PREFIX) + 1))


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _field_type_struct(name: Column | str, json_type: Column | str) -> Column:
    return F.struct(
        F.lit(name).alias("field_name"), F.lit(json_type).alias("json_type")
    )
