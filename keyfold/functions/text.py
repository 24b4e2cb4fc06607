"""Text columns of the landings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8; every ill-formed sequence becomes U+FFFD.

    Null stays null and empty bytes give the empty string.  Nothing is
    trimmed or case-folded, so keys compare exactly as stored.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def utf8_bytes(col: Column | str) -> Column:
    """Text encoded as UTF-8 bytes (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.encode(c, "UTF-8")
