"""Validate tool call arguments against the tool's JSON Schema."""

import operator
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from typing import Any

from afterbell.llm.json_values import canonical, is_reference, find_references

Schema = Mapping[str, Any] | bool

_JSON_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
# Validators by JSON type and keyword. Each takes the value being validated and the keyword's value in the schema.
_KEYWORD_VALIDATORS = {
    "number": {
        "minimum": operator.ge,
        "maximum": operator.le,
        "exclusiveMinimum": operator.gt,
        "exclusiveMaximum": operator.lt,
        "multipleOf": lambda number, divisor: Fraction(str(number))
        % Fraction(str(divisor))
        == 0,
    },
    "string": {
        "minLength": lambda text, min_length: len(text) >= min_length,
        "maxLength": lambda text, max_length: len(text) <= max_length,
        "pattern": lambda text, pattern: re.search(pattern, text),
    },
    "array": {
        "minItems": lambda items, min_items: len(items) >= min_items,
        "maxItems": lambda items, max_items: len(items) <= max_items,
        "uniqueItems": lambda items, unique: not unique
        or len(set(map(canonical, items))) == len(items),
    },
    "object": {
        "minProperties": lambda properties, min_properties: len(properties)
        >= min_properties,
        "maxProperties": lambda properties, max_properties: len(properties)
        <= max_properties,
    },
}
# Keywords whose value is a single subschema, a list of subschemas, or a map of named subschemas, respectively.
_SUBSCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
_SUBSCHEMA_LIST_KEYWORDS = ("prefixItems", "allOf", "anyOf", "oneOf")
_SUBSCHEMA_MAP_KEYWORDS = ("properties", "$defs", "definitions")
# JSON Schema keywords that constrain a value but are not implemented here.
_UNSUPPORTED_KEYWORDS = {
    "$dynamicRef",
    "$recursiveRef",
    "contains",
    "dependencies",
    "dependentRequired",
    "dependentSchemas",
    "if",
    "patternProperties",
    "propertyNames",
    "unevaluatedItems",
    "unevaluatedProperties",
}


def require_supported_schema(root: Schema) -> None:
    """Raise ValueError if the schema has a constraint that ``find_violations`` would ignore or cannot interpret."""
    pending = [root]
    while pending:
        schema = pending.pop()
        if isinstance(schema, bool):
            continue
        if not isinstance(schema, Mapping):
            raise ValueError(f"a schema must be an object or a boolean, not {schema!r}")
        if unsupported := (_UNSUPPORTED_KEYWORDS & schema.keys()) | (
            set(_type_names(schema)) - _JSON_TYPES.keys()
        ):
            raise ValueError(
                f"tool schemas cannot use {', '.join(sorted(unsupported))}"
            )
        if "$ref" in schema:
            _resolve_ref(root, schema["$ref"])
        pending += [
            schema[keyword] for keyword in _SUBSCHEMA_KEYWORDS if keyword in schema
        ]
        pending += [
            subschema
            for keyword in _SUBSCHEMA_LIST_KEYWORDS
            for subschema in schema.get(keyword, ())
        ]
        pending += [
            subschema
            for keyword in _SUBSCHEMA_MAP_KEYWORDS
            for subschema in schema.get(keyword, {}).values()
        ]


def find_violations(value: Any, schema: Schema) -> list[str]:
    """Return the path and keyword of each schema violation in ``value``.

    References to another call's result are assumed valid. ``format`` is treated as an annotation and not enforced.
    """
    try:
        return list(_iter_violations(value, schema, schema, "$"))
    except RecursionError:
        return ["$ nested too deeply"]


def _iter_violations(
    value: Any, schema: Schema, root: Schema, path: str
) -> Iterator[str]:
    if schema is False:
        yield f"{path} not allowed"
    if isinstance(schema, bool) or is_reference(value):
        return
    if not any(type(value) in _JSON_TYPES[name] for name in _type_names(schema)):
        yield f"{path} type"
        return
    yield from (
        f"{path} {keyword}" for keyword in _iter_failed_keywords(value, schema, root)
    )
    if "$ref" in schema:
        yield from _iter_violations(
            value, _resolve_ref(root, schema["$ref"]), root, path
        )
    for subschema in schema.get("allOf", ()):
        yield from _iter_violations(value, subschema, root, path)
    if isinstance(value, list):
        prefix_schemas = dict(enumerate(schema.get("prefixItems", ())))
        for index, element in enumerate(value):
            yield from _iter_violations(
                element,
                prefix_schemas.get(index, schema.get("items", True)),
                root,
                f"{path}[{index}]",
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key} required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key, property_value in value.items():
            property_schema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from _iter_violations(
                property_value, property_schema, root, f"{path}.{key}"
            )


def _iter_failed_keywords(
    value: Any, schema: Mapping[str, Any], root: Schema
) -> Iterator[str]:
    def matches(subschema: Schema) -> bool:
        return not any(_iter_violations(value, subschema, root, "$"))

    enums = [schema.get("enum"), [schema["const"]] if "const" in schema else None]
    if any(
        allowed is not None and canonical(value) not in map(canonical, allowed)
        for allowed in enums
    ):
        yield "enum"
    yield from (
        keyword
        for keyword in ("anyOf", "oneOf")
        if not any(map(matches, schema.get(keyword, [True])))
    )
    if sum(map(matches, schema.get("oneOf", ()))) > 1 and not find_references(value):
        yield "oneOf"
    if "not" in schema and matches(schema["not"]) and not find_references(value):
        yield "not"
    validators = next(
        (
            by_keyword
            for name, by_keyword in _KEYWORD_VALIDATORS.items()
            if type(value) in _JSON_TYPES[name]
        ),
        {},
    )
    yield from (
        keyword
        for keyword, is_valid in validators.items()
        if keyword in schema and not is_valid(value, schema[keyword])
    )


def _type_names(schema: Mapping[str, Any]) -> list[str]:
    names = schema.get("type", _JSON_TYPES)
    return [names] if isinstance(names, str) else list(names)


def _resolve_ref(root: Schema, pointer: str) -> Schema:
    match pointer.split("/"):
        case ["#"]:
            return root
        case [
            "#",
            section,
            name,
        ] if section in _SUBSCHEMA_MAP_KEYWORDS and name in root.get(section, {}):
            return root[section][name]
    raise ValueError(f"{pointer} names no definition of this schema")
