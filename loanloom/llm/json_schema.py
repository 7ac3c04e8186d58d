"""JSON Schema validation as a single column expression over Spark's variant type."""

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

from loanloom.llm.columns import let

Schema = Mapping[str, Any]

# For each JSON type, a regex matching the start of the type name returned by `schema_of_variant`.
_TYPE_PATTERNS = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "array": "ARRAY",
    "object": "OBJECT",
}
_VALIDATION_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's `schema` violations as an array of `path: keyword` strings, empty if the value is missing.

    Raises `ValueError` for unsupported keywords such as `oneOf` or `$ref`, which would otherwise go unchecked.
    """
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"the schema of {path} has unsupported keywords: {', '.join(sorted(unsupported))}"
        )

    def validate(item: Column) -> Column:
        direct = [
            when(is_violated, f"{path}{rule}")
            for rule, is_violated in _iter_rule_checks(item, schema)
        ]
        nested = [
            coalesce(violations, array())
            for violations in _iter_nested_violations(item, schema, path)
        ]
        violations = array_distinct(
            concat(array_compact(array(*direct).cast("array<string>")), *nested)
        )
        return when(item.isNotNull(), violations).otherwise(array())

    return let(value, validate)


def _iter_rule_checks(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    """Yield a (label, violation condition) pair for each rule that applies directly to the value."""
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield ": type", ~reduce(or_, (_is_json_type(value, name) for name in types))
    if "enum" in schema:
        yield ": enum", ~to_json(value).isin(
            [to_json(parse_json(lit(json.dumps(x)))) for x in schema["enum"]]
        )
    if "pattern" in schema:
        yield ": pattern", ~_cast_if_type(value, "string", "string").rlike(
            schema["pattern"]
        )
    range_checks = {
        ("minimum", "maximum"): _cast_if_type(value, "number", "double"),
        ("minLength", "maxLength"): length(_cast_if_type(value, "string", "string")),
        ("minItems", "maxItems"): array_size(_array_items(value)),
    }
    for (min_keyword, max_keyword), actual in range_checks.items():
        if min_keyword in schema:
            yield f": {min_keyword}", actual < schema[min_keyword]
        if max_keyword in schema:
            yield f": {max_keyword}", actual > schema[max_keyword]
    for name in schema.get("required", ()):
        yield f".{name}: required", ~map_contains_key(_object_properties(value), name)
    if schema.get("additionalProperties") is False:
        yield ": additionalProperties", array_size(
            _additional_property_values(value, schema)
        ) > 0


def _iter_nested_violations(
    value: Column, schema: Schema, path: str
) -> Iterator[Column]:
    for name, property_schema in schema.get("properties", {}).items():
        yield find_violations(
            _object_properties(value)[name], property_schema, f"{path}.{name}"
        )
    if "items" in schema:
        yield flatten(
            transform(
                _array_items(value),
                lambda item: find_violations(item, schema["items"], f"{path}[]"),
            )
        )
    if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
        yield flatten(
            transform(
                _additional_property_values(value, schema),
                lambda item: find_violations(item, additional_schema, f"{path}.*"),
            )
        )


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return coalesce(_cast_if_type(value, "number", "double") % 1 == 0, lit(False))
    return schema_of_variant(value).rlike(f"^({_TYPE_PATTERNS[json_type]})")


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast the value to `spark_type` if it matches `json_type`, otherwise return null."""
    return when(
        _is_json_type(value, json_type), try_variant_get(value, "$", spark_type)
    )


def _array_items(value: Column) -> Column:
    return _cast_if_type(value, "array", "array<variant>")


def _object_properties(value: Column) -> Column:
    return _cast_if_type(value, "object", "map<string, variant>")


def _additional_property_values(value: Column, schema: Schema) -> Column:
    declared_properties = list(schema.get("properties", ()))
    return map_values(
        map_filter(
            _object_properties(value), lambda name, _: ~name.isin(declared_properties)
        )
    )
