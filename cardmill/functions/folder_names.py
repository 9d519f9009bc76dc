"""Lossless encoding of arbitrary strings as partition folder names.

Spark's own encoding writes both the empty string and its null marker string to the null partition.
It also fails on values that are too long for a name or unsupported by the file system's encoding.

Names here are plain ASCII: the URL-encoded value with ``~`` for ``%``, e.g. ``Caf~C3~A9+Noir``. The
empty string is encoded as ``~``. A value that cannot be encoded is named by a prefix and its hash,
and must also be stored in the partition's data files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File systems limit names to 255 bytes, which must also fit the partition column's name.
_MAX_NAME_LENGTH = 160
_EMPTY, _DIGEST_MARK = "~", "~~"
_ESCAPES = {"%": "~", "_": "~5F", "*": "~2A"}


def encode_folder_name(text: Column) -> Column:
    """Encode ``text`` as a unique folder name, preserving nulls."""
    prefix = F.substring(_escape(text), 1, _MAX_NAME_LENGTH - 64 - len(_DIGEST_MARK))
    hashed = F.concat(prefix, F.lit(_DIGEST_MARK), F.sha2(text, 256))
    return (
        F.when(text == "", _EMPTY)
        .when(_is_encodable(text), _escape(text))
        .otherwise(hashed)
    )


def unencodable_value(text: Column) -> Column:
    """Return ``text`` if :func:`encode_folder_name` cannot encode it reversibly, else null."""
    return F.when(~_is_encodable(text), text)


def decode_folder_name(name: Column, unencodable: Column) -> Column:
    """Restore a value from its :func:`encode_folder_name` and :func:`unencodable_value` results."""
    decoded = F.try_url_decode(F.replace(name, F.lit("~"), F.lit("%")))
    return F.coalesce(unencodable, F.when(name == _EMPTY, "").otherwise(decoded))


def _escape(text: Column) -> Column:
    escaped = F.url_encode(text)
    for character, escape in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    return escaped


def _is_encodable(text: Column) -> Column:
    return F.is_valid_utf8(text) & (F.length(_escape(text)) <= _MAX_NAME_LENGTH)
