"""Small string helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, which is what (?U)\s matches in Spark.
_WHITE_SPACE_RANGES = (*range(0x09, 0x0E), *range(0x2000, 0x200B))
_WHITE_SPACE_SINGLES = (
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, (*_WHITE_SPACE_SINGLES, *_WHITE_SPACE_RANGES)))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clip(text: Column, length: int) -> Column:
    """Truncate to ``length`` code points. The byte-length check avoids copying short strings."""
    return F.when(F.octet_length(text) <= length, text).otherwise(
        F.substring(text, 1, length)
    )


def contains_any_keyword(text: Column | str, keywords: Iterable[str]) -> Column:
    """Return whether the lowercased text contains any of the lowercase keywords as a substring."""
    lower_text = F.lower(text)
    return reduce(or_, (lower_text.contains(keyword) for keyword in keywords))
