"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A piece is a maximal run of Unicode letters or a maximal run of anything else.
_PIECES = r"(\p{L}+|\P{L}+)"


def title_case(col: Column) -> Column:
    """Capitalise every maximal run of letters and lower-case the rest of it.

    ``santa barbara d'oeste`` becomes ``Santa Barbara D'Oeste``, ``mogi-guacu``
    becomes ``Mogi-Guacu`` and ``in_transit`` becomes ``In_Transit``.  Spark's
    ``initcap`` only capitalises after spaces (``D'oeste``), so the text is cut
    into letter and non-letter pieces, each piece gets an upper-case first
    character and a lower-case remainder (a no-op on non-letters), and the
    pieces are joined again.  Nothing is trimmed; null stays null.
    """
    pieces = F.regexp_extract_all(col, F.lit(_PIECES), 1)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def empty_as_null(col: Column) -> Column:
    """Empty text is missing; text of spaces is kept."""
    return F.nullif(col, F.lit(""))
