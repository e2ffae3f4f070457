"""Text helpers built from Spark SQL functions (JVM-side, inside codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, line breaks, no-break and other
# space separators) and the byte-order mark U+FEFF. Spark's trim() removes only
# ASCII spaces, so targets read from hand-edited CSV files need this instead.
_EDGE_SPACE = "^[\\p{IsWhite_Space}\\x{FEFF}]+|[\\p{IsWhite_Space}\\x{FEFF}]+$"


def unicode_trim(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, and U+FEFF."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def utf8_text(col: Column | str) -> Column:
    """Decode message bytes as UTF-8 text, each invalid byte sequence becoming U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def name_key(col: Column | str) -> Column:
    """Spelling-insensitive key of a place name: trimmed and lower-cased."""
    return F.lower(unicode_trim(col))
