"""Parsers for API response bodies. Malformed or schema-mismatched bodies yield null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct, returning null unless it is one valid JSON object matching ``fields_ddl``."""
    # Spark stops parsing after the first value, so wrap the text in an envelope to detect trailing content.
    # The sentinel must be parsed as the second element, which rejects text that closes the array itself.
    envelope = F.concat(
        F.lit('{"found":['), text, F.lit(',{"_marker":true}],"complete":true}')
    )
    schema = f"found array<struct<{fields_ddl}, _marker: boolean>>, complete boolean, _damaged string"

    def extract_single_object(parsed: Column) -> Column:
        elements = parsed["found"]
        is_single_object = (F.size(elements) == 2) & F.get(elements, 1)["_marker"]
        return F.when(
            parsed["complete"] & parsed["_damaged"].isNull() & is_single_object,
            F.get(elements, 0),
        )

    # Bind the result to a lambda argument so the JSON is parsed once, however often it is referenced.
    return F.transform(
        F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
        extract_single_object,
    )[0]


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a single valid JSON object."""
    return parse_json_object(text, "status: string").isNotNull()


def results_array(body: Column) -> Column:
    """Return each element of ``results`` as a JSON string, or null if ``results`` is not an array."""
    return parse_json_object(body, "results: array<string>").results


def results_object(body: Column) -> Column:
    """Return ``results`` as a JSON string in a single-element array, or null if it is not an object."""
    is_object = parse_json_object(
        body, "results: struct<name: string>"
    ).results.isNotNull()
    return F.when(is_object, F.array(F.from_json(body, "results string").results))
