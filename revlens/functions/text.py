"""Text clean-up as JVM-side Column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Unicode calls white space.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                                0x205F, 0x3000]))


def strip(text: Column) -> Column:
    """``text`` without white space at either end."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else, accented letters included, as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
