"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL part, so that NULL and '' get different keys.
# Stored keys were built with this text, so it must never change.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def _part(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_KEY_TEXT))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined with '-'.

    A NULL part is replaced by :data:`NULL_KEY_TEXT`; case and blanks matter,
    so ``surrogate_key(lit('ups'))`` is ``7b0746dabfaed032913530c495453f0f``.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    if len(cols) == 1:
        return F.md5(_part(cols[0]))
    return F.md5(F.concat_ws("-", *[_part(c) for c in cols]))


def text_key(*cols: Column | str, sep: str = "|") -> Column:
    """Key values as text joined with ``sep`` (used to name offending rows)."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    if len(parts) == 1:
        return parts[0]
    return F.concat_ws(sep, *[F.coalesce(p, F.lit("")) for p in parts])
