"""Text splitting and strict number parsing.

Lines are split the way the JVM's ``String.split`` does it: at every single
separator, keeping leading and inner empty pieces, dropping trailing empty
pieces.  An empty line gives one empty piece; a line made only of separators
gives none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An optional minus sign and digits only.
WHOLE_PATTERN = r"^-?[0-9]+\z"
#: Digits with an optional sign and one optional decimal point; no spaces, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def split_dropping_trailing(col: Column, sep: str) -> Column:
    """Split ``col`` at every ``sep`` (a single literal character), dropping trailing empty pieces."""
    esc = re.escape(sep)
    # \z is the very end; $ would also match before a final line end.
    stripped = F.regexp_replace(col, rf"({esc})+\z", "")
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def strict_whole(col: Column) -> Column:
    """BIGINT when ``col`` is exactly a whole number that fits, else null."""
    return F.when(col.rlike(WHOLE_PATTERN), col.try_cast("bigint"))


def strict_decimal(col: Column) -> Column:
    """DOUBLE when ``col`` is exactly a plain decimal number, else null (``13`` gives 13.0)."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
