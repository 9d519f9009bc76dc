"""Traversal of JSON documents in document order.

``VARIANT`` sorts field names and Spark's JSON paths have no recursive descent, so built-in
functions cannot find the first string at any depth. These helpers run inside Arrow tasks.
"""

import json
import json.scanner
import re
import sys
from collections.abc import Callable, Sequence
from decimal import Decimal, InvalidOperation
from itertools import repeat
from typing import Any

from cardmill.functions.text import WHITE_SPACE

_SEPARATOR_PATTERN = re.compile(r"[\s:,]*")
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _scan(decoder: json.JSONDecoder, text: str, start: int) -> tuple[Any, int]:
    """Decode the value at ``start``, however deeply nested, and return it with its end offset."""
    try:
        return decoder.raw_decode(text, start)
    except RecursionError:
        # The C scanner is limited by the C stack; the Python one only by the recursion limit.
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(original_limit + 2 * len(text))
        try:
            return decoder.raw_decode(text, start)
        finally:
            sys.setrecursionlimit(original_limit)


def decode(text: str, parse_number: Callable[[str], Any] = float) -> Any:
    """Decode JSON of any depth, or raise ``ValueError``. Numbers are floats by default."""
    text = text.strip(WHITE_SPACE)
    decoder = json.JSONDecoder(
        parse_int=parse_number,
        parse_float=parse_number,
        parse_constant=_reject_constant,
    )
    value, end = _scan(decoder, text, 0)
    if end < len(text):
        raise ValueError("Text follows the JSON value")
    return value


def parse_fields_with_raw_text(text: str) -> dict[str, tuple[Any, str]]:
    """Map each field of a valid JSON object to its value (numbers as decimals) and raw text."""
    decoder = json.JSONDecoder(parse_int=_parse_decimal, parse_float=_parse_decimal)
    fields = {}
    pos = _SEPARATOR_PATTERN.match(text, text.index("{") + 1).end()
    while text[pos] != "}":
        name, pos = _scan(decoder, text, pos)
        start = _SEPARATOR_PATTERN.match(text, pos).end()
        value, end = _scan(decoder, text, start)
        fields[name], pos = (value, text[start:end]), _SEPARATOR_PATTERN.match(
            text, end
        ).end()
    return fields


def _parse_decimal(number: str) -> Decimal:
    try:
        return Decimal(number)
    except InvalidOperation:
        return Decimal("Infinity")


def decode_or_none(text: str | None) -> Any:
    """Decode JSON text, returning None if it is missing or invalid."""
    try:
        return None if text is None else decode(text)
    except ValueError:
        return None


def replace_unpaired_surrogates(text: str) -> str:
    """Replace each unpaired surrogate with ``?``, matching how the JVM decodes them."""
    return text.encode("utf-8", "replace").decode("utf-8")


def first_text(document: Any, names: Sequence[str]) -> tuple[str, str] | None:
    """Return the name and value of the first non-blank string field whose name is in ``names``.

    Traversal is pre-order, with siblings in document order. Within an object, the order of
    ``names`` determines priority.
    """
    stack = [document]
    while stack:
        node = stack.pop()
        if type(node) is list:
            stack.extend(reversed(node))
        elif type(node) is dict:
            for name in names:
                if type(node.get(name)) is str and node[name].strip(WHITE_SPACE):
                    return name, replace_unpaired_surrogates(node[name])
            stack.extend(reversed(node.values()))
    return None


def extract_typed_paths(text: str) -> list[tuple[str, str]]:
    """Return the path and type of every value in JSON text, such as ``("$.sizes[]", "object")``."""
    try:
        nodes = [("$", decode(text))]
    except ValueError:
        return [("$", "invalid")]
    # Breadth-first traversal: the list is extended during iteration until it holds every node.
    for path, node in nodes:
        if type(node) is dict:
            nodes += [(f"{path}.{name}", child) for name, child in node.items()]
        elif type(node) is list:
            nodes += zip(repeat(f"{path}[]"), node)
    return [(path, _TYPE_NAMES[type(node)]) for path, node in nodes]
