"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters stripped from keys and labels (those for which
# Python's str.isspace is true): tab to carriage return, the separators
# 0x1C-0x1F, space, next line, no-break space, ogham space mark, the spaces
# U+2000-U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE_CODEPOINTS = (
    list(range(0x09, 0x0E))
    + list(range(0x1C, 0x20))
    + [0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; null stays null.

    A character-set trim, which Spark runs in generated code without a
    regular expression.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITESPACE_CHARS))
