"""Coercion of externally supplied ids into stored ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space beyond ASCII counts too. An id must end with the text: "$" would
# also match before a final line break.
_SPACE = r"[\s\x1C-\x1F\x85\p{Z}]+"


def _is_hex(col: Column, digits: int) -> Column:
    return col.rlike(rf"^[0-9a-f]{{{digits}}}\z")


def cleaned_id(col: Column | str) -> Column:
    """An id as sent, without white space around it and in lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, rf"^{_SPACE}|{_SPACE}\z", ""))


def coerce_id(col: Column | str, hex_digits: int = 32) -> Column:
    """Trim white space and lower-case; null unless the result is ``hex_digits`` hex digits.

    An id and its upper-case or space-padded form coerce to the same id, and a
    valid stored id coerces to itself.
    """
    cleaned = cleaned_id(col)
    return F.when(_is_hex(cleaned, hex_digits), cleaned)


def is_stored_id(col: Column | str, hex_digits: int = 32) -> Column:
    """True for ids already in stored form: exactly ``hex_digits`` lowercase hex digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_is_hex(c, hex_digits), F.lit(False))


def derived_task_id(handler: str, id_col: Column | str) -> Column:
    """A task id derived from handler and document id, formatted like a UUID.

    Deriving it (rather than drawing a random one) makes re-running a job
    reproduce the same work items instead of duplicating them.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    h = F.sha2(F.concat(F.lit(handler + ":"), c), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
