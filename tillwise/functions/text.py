"""Text cleaning and pattern matching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end; Spark's trim() only removes spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# The Unicode White_Space characters, the same set (?U)\s matches.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def _is_space(ch: Column) -> Column:
    """True when a one-character string is white space (or empty)."""
    return F.instr(F.lit(WHITE_SPACE), ch) > 0


def clean_text(col: Column | str) -> Column:
    """Trim Unicode white space at both ends and upper-case; NULL stays NULL.

    Most values begin and end with a visible ASCII character, which two comparisons tell. Only
    those with white space at an end go through the regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    last = F.substring(c, -1, 1)
    visible = (c >= "!") & (c < "\x7f") & last.between("!", "~")
    edged = _is_space(F.substring(c, 1, 1)) | _is_space(last)
    return F.upper(F.when(visible, c).when(edged, F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c))


def like_any(col: Column | str, patterns: list[str] | tuple[str, ...]) -> Column:
    """SQL LIKE against any pattern: % any text, _ one character, all else literal."""
    c = F.col(col) if isinstance(col, str) else col
    if not patterns:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [c.like(p.replace("\\", "\\\\")) for p in patterns])
