"""Mergeable summary statistics.

Partial summaries can be merged, so a job can pre-aggregate, store the result and update it
incrementally without rescanning earlier rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_FIELDS = ("count", "total", "spread", "low", "high")


@dataclass(frozen=True, eq=False)
class Summary:
    """Summary statistics as column expressions. `spread` is the sum of squared deviations from the mean."""

    count: Column
    total: Column
    spread: Column
    low: Column
    high: Column

    @classmethod
    def of(cls, value: Column, window: WindowSpec | None = None) -> "Summary":
        """Aggregate the non-null values in a group or window frame."""
        aggregates = [
            F.count(value),
            F.sum(value),
            F.regr_sxx(value, value),
            F.min(value),
            F.max(value),
        ]
        count, total, spread, low, high = _apply_window(aggregates, window)
        return cls(count, F.zeroifnull(total), F.zeroifnull(spread), low, high)

    @classmethod
    def repeated(cls, value: Column, count: Column) -> "Summary":
        """Build the summary of a single value repeated `count` times."""
        return cls(count, value * count, F.lit(0.0), value, value)

    @classmethod
    def unpack(cls, struct_col: Column | str) -> "Summary":
        """Read a summary from a struct column created by `pack`. `merge` treats null as an empty summary."""
        struct_col = F.col(struct_col) if isinstance(struct_col, str) else struct_col
        return cls(*[struct_col[name] for name in _FIELDS])

    def pack(self) -> Column:
        """Pack the summary into a struct column for storage or downstream use."""
        return F.struct(*[getattr(self, name).alias(name) for name in _FIELDS])

    def merge(self, window: WindowSpec | None = None) -> "Summary":
        """Merge the partial summaries in a group or window frame.

        The between-group sum of squares, sum(count * (partial mean - mean) ** 2), is computed as the
        difference of two co-moments. Spark accumulates these around running means, which avoids the
        precision loss of a naive sum of squares on large values with low variance.
        """
        aggregates = [
            F.sum(self.count),
            F.sum(self.total),
            F.sum(self.spread),
            F.regr_sxy(self.total, self._quotient),
            F.regr_sxy(self.count, self._quotient),
            F.min(self.low),
            F.max(self.high),
        ]
        count, total, ss_within, sxy_total, sxy_count, low, high = _apply_window(
            aggregates, window
        )
        ss_between = F.greatest(
            sxy_total - F.try_divide(total, count) * sxy_count, F.lit(0.0)
        )
        return Summary(
            F.zeroifnull(count),
            F.zeroifnull(total),
            F.zeroifnull(ss_within + ss_between),
            low,
            high,
        )

    def combine(self, *others: "Summary") -> "Summary":
        """Merge this summary with other summaries in the same row."""
        parts = (self, *others)
        count = sum(part.count for part in parts)
        total = sum(part.total for part in parts)
        grand_mean = F.try_divide(total, count)
        ss_between = sum(
            part.count * F.pow(F.zeroifnull(part._quotient - grand_mean), 2)
            for part in parts
        )
        low = F.least(*[part.low for part in parts])
        high = F.greatest(*[part.high for part in parts])
        return Summary(
            count, total, sum(part.spread for part in parts) + ss_between, low, high
        )

    @property
    def mean(self) -> Column:
        """The mean: null for an empty summary, and free of rounding error if all values are equal."""
        return F.when(self.low == self.high, self.low).otherwise(self._quotient)

    @property
    def sample_std(self) -> Column:
        """The sample standard deviation: null for fewer than two values, 0 if all values are equal."""
        return self._std(self.count - 1)

    @property
    def population_std(self) -> Column:
        """The population standard deviation: null for an empty summary, 0 if all values are equal."""
        return self._std(self.count)

    @property
    def _quotient(self) -> Column:
        return F.try_divide(self.total, self.count)

    def _std(self, degrees_of_freedom: Column) -> Column:
        stddev = F.sqrt(F.try_divide(self.spread, degrees_of_freedom))
        return F.when(
            degrees_of_freedom > 0, F.when(self.low == self.high, 0.0).otherwise(stddev)
        )


def _apply_window(aggregates: list[Column], window: WindowSpec | None) -> list[Column]:
    return (
        aggregates
        if window is None
        else [aggregate.over(window) for aggregate in aggregates]
    )
