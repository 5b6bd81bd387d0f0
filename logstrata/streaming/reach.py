"""Time ranges affected by a batch, used for partition pruning and data skipping."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions.times import from_epoch_seconds
from logstrata.sources.versioned import day_label


def day_of_second(second: Column | str) -> Column:
    """Return the day partition label for an epoch second."""
    return day_label(from_epoch_seconds(second))


@dataclass(frozen=True)
class Reach:
    """The minimum start and maximum end second of the intervals that overlap each day."""

    days: dict[str, tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, start: Column, end: Column) -> "Reach":
        """Compute per-day bounds from each row's interval, which must be shorter than a day."""
        day = F.explode(F.array(day_of_second(start), day_of_second(end)))
        daily_bounds = (
            df.withColumn("_day", day).groupBy("_day").agg(F.min(start), F.max(end))
        )
        return cls(
            {
                label: (earliest, latest)
                for label, earliest, latest in daily_bounds.collect()
            }
        )

    def meets(self, start_col: str, end_col: str) -> Column:
        """Build an interval overlap predicate that lets Parquet skip files outside the bounds."""
        predicates = [
            (F.col(start_col) <= high) & (F.col(end_col) >= low)
            for low, high in self.days.values()
        ]
        while len(predicates) > 1:
            predicates = [*predicates[2:], predicates[0] | predicates[1]]
        return predicates[0] if predicates else F.lit(False)
