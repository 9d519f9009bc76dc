"""Text cleaning, tokenization and formatting."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill.errors import ConfigurationError
from cardmill.plans.evaluation import let

# All characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

_TAG = r"<[A-Za-z/!][^>]*+>"
_TERM_CHARACTERS = r"\p{L}0-9"
# Matches any whitespace sequence except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"\p{IsWhite_Space}{2,}|[\p{IsWhite_Space}&&[^ ]]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return ~F.rlike(text, F.lit(r"\P{IsWhite_Space}"))


def stripped_or_null(text: Column | str) -> Column:
    """Strip ``text``, returning null if the result is empty."""
    return let(strip(text), lambda stripped: F.when(stripped != "", stripped))


def without_tags(text: Column | str) -> Column:
    """Replace each HTML tag with a space, preserving any ``<`` that does not open a tag."""
    # Skip the text after the last `>`: each `<` there would scan to the end without matching.
    tail = F.substring_index(text, ">", -1)
    head = F.left(text, F.length(text) - F.length(tail))
    cleaned = F.concat(F.regexp_replace(head, _TAG, " "), tail)
    return F.coalesce(F.when(F.contains(text, F.lit("<")), cleaned), text)


def clean_text(text: Column | str) -> Column:
    """Remove HTML tags, collapse whitespace to single spaces and trim the result."""
    return F.trim(F.regexp_replace(without_tags(text), _IRREGULAR_WHITESPACE, " "))


def terms(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens outside HTML tags, preserving order and duplicates."""
    return F.regexp_extract_all(
        F.lower(without_tags(text)), F.lit(f"[{_TERM_CHARACTERS}]+"), 0
    )


def spelling_key(text: Column | str) -> Column:
    """Normalize a name to a matching key that ignores case, whitespace and punctuation."""
    return F.regexp_replace(F.lower(text), f"[^{_TERM_CHARACTERS}]+", "")


def digest(text: Column | str) -> Column:
    """Return the SHA-256 hash of ``text``, to avoid shuffling full text for equality checks."""
    return F.unhex(F.sha2(text, 256))


def text_index() -> Column:
    """Build a product's searchable text by joining its non-null text fields with newlines."""
    return F.concat_ws("\n", "name", "brand", "supplier", "description")


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with its column from ``values``."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in values:
            raise ConfigurationError(
                f"{template!r} uses {{{name}}}; known are {sorted(values)}"
            )
        parts.append(values[name].cast("string"))
    return F.concat(*parts)
