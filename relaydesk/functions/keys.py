"""UUID key normalisation so that keys compare by value, not by spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key is 32 hex digits, hyphenated 8-4-4-4-12 or plain, optionally in braces.
_UUID_FORM = r"^\{?([0-9a-fA-F]{8})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{4})-?([0-9a-fA-F]{12})\}?\z"
_HYPHENATED = r"^\{?[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}?\z"
_PLAIN = r"^\{?[0-9a-fA-F]{32}\}?\z"


def uuid_is_valid(col: Column) -> Column:
    """True for text in an accepted UUID form, NULL for NULL input."""
    braces_balanced = col.startswith("{") == col.endswith("}")
    return (col.rlike(_HYPHENATED) | col.rlike(_PLAIN)) & braces_balanced


def is_canonical_uuid(col: Column) -> Column:
    """Already lower-case hyphenated 8-4-4-4-12, tested with plain string functions.

    Most stored keys are canonical; this test costs no regular expression, so
    the regex-based path below runs only for the other spellings.
    """
    hyphens_placed = (
        (F.substring(col, 9, 1) == "-")
        & (F.substring(col, 14, 1) == "-")
        & (F.substring(col, 19, 1) == "-")
        & (F.substring(col, 24, 1) == "-")
    )
    only_hex_and_four_hyphens = F.translate(col, "0123456789abcdef", "") == F.lit("----")
    return (F.length(col) == 36) & hyphens_placed & only_hex_and_four_hyphens


def uuid_or_null(col: Column) -> Column:
    """Canonical lower-case hyphenated form, or NULL when not a UUID."""
    canonical = F.lower(F.regexp_replace(col, _UUID_FORM, "$1-$2-$3-$4-$5"))
    return F.when(is_canonical_uuid(col), col).when(uuid_is_valid(col), canonical)


def uuid_key(col: Column | str, what: str = "key") -> Column:
    """Validate and normalise a UUID key; malformed text fails the job.

    NULL stays NULL.  The check runs only on the rows that reach it, so apply
    it after the filters that decide which rows a report keeps.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(is_canonical_uuid(c), c)
        .when(uuid_is_valid(c), F.lower(F.regexp_replace(c, _UUID_FORM, "$1-$2-$3-$4-$5")))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed UUID in {what}: "), c)))
    )
