"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, Ogham space mark,
# en quad through hair space (U+2000-U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    Spark's one-argument ``trim`` only removes ASCII spaces; ``btrim`` with
    the full white-space set also removes tabs, newlines, no-break and
    ideographic spaces, with a character scan instead of a regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_SPACE_CHARS))
