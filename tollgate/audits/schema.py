"""Detect schema drift between the raw JSON and the declared schema for each run date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from tollgate.functions.json_text import NUMBER_MARKER, parse_records, quote_numbers

_JSON_TYPES = {
    "BIGINT": "long",
    "DECIMAL": "double",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def schema_drift(lines_df: DataFrame, declared_fields: Sequence[str]) -> DataFrame:
    """Infer field types per run date in one job and compare them with the declared string fields.

    `lines_df` has a `run_date` column and the raw line in `value`; malformed lines are ignored.
    `drift` is "unexpected", "missing", "retyped" or "none".
    """
    records = parse_records(
        quote_numbers("value"), MapType(StringType(), VariantType())
    )
    observed_df = (
        lines_df.select("run_date", F.explode(records).alias("record"))
        .select("run_date", F.inline(_deduplicate_entries(F.col("record"))))
        .withColumn("variant_type", F.schema_of_variant("value"))
        .withColumn("kind", _infer_json_type(F.col("value"), F.col("variant_type")))
        .select("run_date", F.col("key").alias("field_name"), "kind")
    )
    declared_df = (
        lines_df.select("run_date")
        .distinct()
        .withColumn("field_name", F.explode(F.lit(declared_fields)))
    )

    min_type = F.col("least_kind")
    max_type = F.col("greatest_kind")
    inferred_type = (
        F.when(min_type == max_type, min_type)
        .when((min_type == "double") & (max_type == "long"), "double")
        .when(min_type != max_type, "string")
    )
    is_declared = F.col("field_name").isin(declared_fields)
    drift = (
        F.when(~is_declared, "unexpected")
        .when(inferred_type.isNull(), "missing")
        .when(inferred_type != "string", "retyped")
        .otherwise("none")
    )
    return (
        observed_df.unionByName(declared_df, allowMissingColumns=True)
        .groupBy("run_date", "field_name", "kind")
        .agg(F.count("kind").alias("values"))
        .groupBy("run_date", "field_name")
        .agg(
            F.sum("values").alias("value_count"),
            F.min("kind").alias("least_kind"),
            F.max("kind").alias("greatest_kind"),
        )
        .filter(is_declared | (F.col("value_count") > 0))
        .withColumns({"inferred_type": inferred_type, "drift": drift})
        .drop("least_kind", "greatest_kind")
    )


def _deduplicate_entries(record: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last value for duplicate keys."""
    keys = F.map_keys(record)
    entries = F.map_entries(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicate_keys, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _infer_json_type(value: Column, variant_type: Column) -> Column:
    """Return the JSON type of a variant, which may be a quoted number, or null for JSON null."""
    text = value.cast("string")
    numeric_type = F.when(text.rlike("[.eE]"), "double").otherwise("long")
    text_type = F.when(text.startswith(NUMBER_MARKER), numeric_type).otherwise("string")
    json_type = F.when(variant_type == "STRING", text_type)
    for prefix, type_name in _JSON_TYPES.items():
        json_type = json_type.when(variant_type.startswith(prefix), type_name)
    return json_type
