"""Column expression for removing byte ranges from a text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove ``spans``, a sorted array of disjoint ``(start, end)`` byte ranges, from ``content``."""

    def concat_gaps(data: Column) -> Column:
        gap_starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        gap_ends = F.array_append(spans["start"], F.length(data).cast("long"))
        # Casts between binary and string are lossless, and array_join only accepts strings.
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    # Bind the content to a lambda variable so it is evaluated once instead of once per span.
    return F.transform(F.array(content), concat_gaps)[0]
