"""Column expressions for response sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstrata.functions.text import matches_whole

BYTES_PER_KB = 1024

_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def bytes_to_kb(size: Column) -> Column:
    """Convert a logged byte count to KB, rounded half up to two decimals; null if not numeric."""
    return F.when(
        matches_whole(size, _NUMBER), F.round(size.try_cast("double") / BYTES_PER_KB, 2)
    )


def size_hundredths() -> Column:
    """Convert ``size_in_kb`` to a whole number of hundredths of a KB, treating null as 0.

    Integer-valued doubles sum exactly, so totals don't depend on how rows are partitioned.
    """
    return F.rint(F.coalesce("size_in_kb", F.lit(0.0)) * 100)


def total_kb(hundredths: Column | str) -> Column:
    """Sum sizes given in hundredths of a KB and return the total in KB."""
    return F.sum(hundredths) / 100
