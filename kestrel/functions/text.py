"""Text expressions: separator splitting, strict number parsing and trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of integers written in plain decimal: optional minus, digits only.
DECIMAL_INTEGER = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_regex(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return r"\Q" + sep + r"\E"


def split_tokens(c, sep: str) -> Column:
    """Split on a literal separator the way ``String.split`` does on the JVM.

    Empty tokens before or between separators are kept, trailing empty
    tokens are dropped, a line made only of separators gives no token and an
    empty line gives one empty token.
    """
    c = _col(c)
    q = quote_regex(sep)
    stripped = F.regexp_replace(c, f"(?:{q})+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, q, -1)))


def strict_int(c, bits: int = 32) -> Column:
    """Parse a plain decimal integer; anything else (spaces, signs, overflow) gives null."""
    c = _col(c)
    target = "int" if bits == 32 else "bigint"
    return F.when(c.rlike(DECIMAL_INTEGER), c.try_cast(target))


def trim_control(c) -> Column:
    """Remove characters up to U+0020 (controls, newlines, spaces) at both ends."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def dotted_part(c, i: int) -> Column:
    """The ``i``-th (1-based) dot-separated part of a name, null when missing."""
    parts = F.split(_col(c), r"\.", -1)
    return F.when(F.size(parts) >= i, F.element_at(parts, i))
