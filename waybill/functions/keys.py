"""Salted surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, md5

# Key format. Changing either value changes every stored key.
SEPARATOR = "|"
NULL_MARKER = "_null_"


def surrogate_key(salt: str, *columns: str) -> Column:
    """Return the MD5 hex digest of the salt and the given columns; never null.

    Fact tables derive foreign keys from their own columns, so loading them needs no dimension lookup.
    The salt prevents someone who knows a tracking number from finding that parcel's rows.
    """
    parts = [
        expr(f"coalesce(cast(`{name}` AS string), '{NULL_MARKER}')") for name in columns
    ]
    return md5(concat_ws(SEPARATOR, lit(salt), *parts))
