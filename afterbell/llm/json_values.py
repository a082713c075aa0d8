"""Strict parsing and canonical serialisation of individual JSON values."""

import json
import math
from typing import Any

# An object with only this key is a reference to a tool call's result. Its value is the call id.
REFERENCE_KEY = "$result"


def parse(text: str) -> Any:
    """Parse a JSON value, normalising ``3.0`` to ``3``.

    Raises ValueError on duplicate keys, non-finite numbers and lone surrogates.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=_number,
            parse_constant=_number,
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def canonical(value: Any) -> str:
    """Serialise a value as canonical JSON: sorted keys, no whitespace and only the required escapes."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def find_references(value: Any) -> set[str]:
    """Return the ids of the tool calls whose results are referenced in ``value``, at any depth."""
    call_ids, stack = set(), [value]
    while stack:
        current = stack.pop()
        if is_reference(current):
            call_ids.add(current[REFERENCE_KEY])
        elif isinstance(current, (dict, list)):
            stack.extend(current.values() if isinstance(current, dict) else current)
    return call_ids


def is_reference(value: Any) -> bool:
    """Return whether ``value`` is a reference to the result of another tool call."""
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
