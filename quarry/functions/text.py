"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that count as whitespace when cleaning review text: tab, line feed,
# U+000B, U+000C, carriage return, U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000 (the Unicode white-space
# set that Python's ``\s`` matches).
CLEAN_WHITESPACE = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}"
)
# Everything else that survives cleaning: ASCII letters, digits and . , ! ?
CLEAN_KEEP = r"a-zA-Z0-9.,!?"
CLEAN_PATTERN = f"[^{CLEAN_KEEP}{CLEAN_WHITESPACE}]"


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; a null part is left out with its space."""
    return F.concat_ws(" ", first, last)


def clean_text(col: Column | str) -> Column:
    """Drop every character except ASCII letters, digits, ``.,!?`` and whitespace.

    Nothing is trimmed or lower-cased. Emoji, accents, apostrophes and hyphens go.
    """
    return F.regexp_replace(col, CLEAN_PATTERN, "")


def code_points(col: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts as one)."""
    return F.length(col)


def fill_missing(df, token: str = "-", cols=None):
    """Replace nulls in string columns (or the named ``cols``) with ``token``.

    Non-string columns named in ``cols`` are turned into strings first, so that the
    token fits; unnamed non-string columns are left as they are.
    """
    from pyspark.sql import types as T

    names = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in names:
            if not isinstance(f.dataType, T.StringType):
                c = c.cast("string")
            c = F.coalesce(c, F.lit(token))
        out.append(c.alias(f.name))
    return df.select(*out)
