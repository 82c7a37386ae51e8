"""Strict, typed parsing of JSON documents.

``from_json`` alone is permissive: it ignores text after the closing brace, accepts single quotes, and coerces numbers
to strings. This module requires exactly one well-formed object, and returns null for fields of the wrong type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    md5,
    schema_of_variant,
    size,
    struct,
    transform,
    transform_values,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    VariantType,
)

from fitledger.functions.numbers import parse_iso_timestamp
from fitledger.functions.text import once

SENTINEL_FIELD = "_seal"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_json(
    df: DataFrame,
    schema: str,
    json_col: str = "body",
    output_col: str = "doc",
    allow_nan: bool = False,
) -> DataFrame:
    """Parse ``json_col`` into ``output_col`` with a struct or map ``schema``, giving null if it is not a JSON object.

    ``allow_nan`` accepts the NaN and Infinity literals that Python writes. For duplicate keys, the last value is used.
    Inside arrays this requires ``spark.sql.variant.allowDuplicateKeys``, which ``build_session`` sets.
    """
    options = STRICT_JSON_OPTIONS | {"allowNonNumericNumbers": str(allow_nan).lower()}
    target_type = DataType.fromDDL(schema)
    # The parser reaches the sentinel only if the input is complete and has no trailing content. The input cannot forge
    # the sentinel because it cannot contain its own hash.
    wrapped_json = concat(
        lit("["), json_col, lit(f',{{"{SENTINEL_FIELD}":"'), md5(json_col), lit('"}]')
    )
    variant_schema = _to_variant_schema(target_type)
    envelope_schema = ArrayType(
        variant_schema.add(SENTINEL_FIELD, VariantType())
        if isinstance(variant_schema, StructType)
        else variant_schema
    )
    parsed = col("_envelope")
    valid_doc = when(
        get(parsed, 1)[SENTINEL_FIELD].cast("string") == md5(json_col), get(parsed, 0)
    )
    return (
        df.withColumn(
            "_envelope", once(from_json(wrapped_json, envelope_schema, options))
        )
        .withColumn(output_col, valid_doc)
        .withColumn(output_col, once(_cast_variant(col(output_col), target_type)))
        .drop("_envelope")
    )


def get_string_field(value: Column, path: str) -> Column:
    """Extract the string at a JSON path of a variant, or null if it is missing or has another type."""
    return _cast_variant(try_variant_get(value, path, "variant"), StringType())


def get_numeric_field(value: Column, path: str) -> Column:
    """Extract the number at a JSON path of a variant, or null if it is missing or has another type."""
    return _cast_variant(try_variant_get(value, path, "variant"), DoubleType())


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace the schema's leaf types with variants, which preserve the original JSON types."""
    match data_type:
        case StructType():
            schema = StructType()
            for field in data_type:
                schema.add(field.name, _to_variant_schema(field.dataType))
            return schema
        case MapType():
            return MapType(StringType(), VariantType())
        case ArrayType():
            return ArrayType(VariantType())
    return VariantType()


def _cast_variant(value: Column, target_type: DataType) -> Column:
    match target_type:
        case StructType():
            fields = [
                _cast_variant(value[field.name], field.dataType).alias(field.name)
                for field in target_type
            ]
            return when(value.isNotNull(), struct(*fields))
        case MapType():
            return transform_values(
                _deduplicate_keys(value),
                lambda _, item: _cast_variant(item, target_type.valueType),
            )
        case VariantType() | ArrayType(elementType=VariantType()):
            return value
        case ArrayType(elementType=StructType() as element_type):
            return transform(
                value,
                lambda item: _cast_variant(
                    item.try_cast(_to_variant_schema(element_type)), element_type
                ),
            )
        case TimestampNTZType():
            return parse_iso_timestamp(_cast_variant(value, StringType()))
        case StringType():
            return when(schema_of_variant(value) == "STRING", value.cast("string"))
        case IntegralType():
            return when(
                schema_of_variant(value) == "BIGINT", value.try_cast(target_type)
            )
        case DoubleType():
            return when(
                schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
                value.try_cast("double"),
            )
    raise TypeError(f"JSON members cannot be declared as {target_type.simpleString()}.")


def _deduplicate_keys(map_col: Column) -> Column:
    """Keep the last value for each map key, since the JSON parser retains duplicate keys."""
    keys = map_keys(map_col)
    last_entries = F.filter(
        map_entries(map_col),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry.key
        ),
    )
    return when(
        size(array_distinct(keys)) < size(keys), map_from_entries(last_entries)
    ).otherwise(map_col)
