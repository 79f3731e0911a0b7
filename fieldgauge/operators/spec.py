"""Profile specification: the columns to profile and the mergeable metrics derived from them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from fieldgauge.functions.identifiers import quoted

STATISTICS = ("sum", "avg", "min", "max", "count")

# SQL templates for merging metrics. Spark orders NaN above every number, so ``min`` would ignore
# a NaN, whereas ``-max(-x)`` propagates it.
SUM_SQL = "sum({})"
MIN_SQL = "-max(-{})"
MAX_SQL = "max({})"


class Metric(NamedTuple):
    """A mergeable profile metric, with its per-row SQL expression and its SQL merge template."""

    name: str
    of_row: str
    merge_rule: str


@dataclass(frozen=True)
class ProfileSpec:
    """The columns and options that define a profile.

    Attributes:
        text: columns that get an exact distinct count, with null counted as a value.
        numeric: columns cast to double for sum, average, minimum, maximum and count.
        counters: additional named totals, each an integer SQL expression summed over the rows.
        weight: SQL for a row's frequency weight; 0 excludes it from everything but the counters.
        scale: if set, sum as decimals with this scale, so that sums are deterministic.
    """

    text: Sequence[str] = ()
    numeric: Sequence[str] = ()
    counters: Mapping[str, str] = field(default_factory=dict)
    weight: str | None = None
    scale: int | None = None

    def counting(self, **counters: str) -> "ProfileSpec":
        """Return a copy of this spec with additional counters."""
        return replace(self, counters={**self.counters, **counters})

    def carrying(self, *columns: str) -> "ProfileSpec":
        """Return a copy of this spec that also sums the given integer input columns."""
        return self.counting(**{column: quoted(column) for column in columns})

    def figures(self) -> list[Metric]:
        """Return the metrics, defined over the columns that ``inputs`` produces."""
        weight_sql = "_weight" if self.weight else "1L"
        metrics = [
            Metric(name, f"_counter_{i}", SUM_SQL)
            for i, name in enumerate(self.counters)
        ]
        metrics.append(Metric("row_count", weight_sql, SUM_SQL))
        for i, column in enumerate(self.numeric):
            value_sql = f"_number_{i}"
            addend = self.addend(value_sql) + (
                f" * {weight_sql}" if self.weight else ""
            )
            metrics += [
                Metric(f"{column}_sum", addend, SUM_SQL),
                Metric(f"{column}_min", value_sql, MIN_SQL),
                Metric(f"{column}_max", value_sql, MAX_SQL),
                Metric(
                    f"{column}_count",
                    f"if({value_sql} IS NULL, 0L, {weight_sql})",
                    SUM_SQL,
                ),
            ]
        return metrics

    def inputs(self) -> list[str]:
        """Return SQL expressions that compute each row's inputs once, for reuse across metrics."""
        numeric_exprs = [
            f"try_cast({quoted(column)} AS double)" for column in self.numeric
        ]
        inputs = [
            f"bigint({sql}) AS _counter_{i}"
            for i, sql in enumerate(self.counters.values())
        ]
        if self.weight:
            inputs.append(f"bigint({self.weight}) AS _weight")
            numeric_exprs = [
                f"if(bigint({self.weight}) > 0, {sql}, NULL)" for sql in numeric_exprs
            ]
        return inputs + [f"{sql} AS _number_{i}" for i, sql in enumerate(numeric_exprs)]

    def addend(self, value_sql: str) -> str:
        """Return SQL that converts a double expression to the type used for summation."""
        if self.scale is None:
            return value_sql
        finite_sql = f"if(abs({value_sql}) < double('inf'), {value_sql}, NULL)"
        return f"cast({finite_sql} AS decimal(28, {self.scale}))"

    def results(self) -> list[str]:
        """Return SQL expressions that derive the final profile columns from the merged metrics."""
        count_columns = [
            *self.counters,
            "row_count",
            *(f"{column}_unique" for column in self.text),
        ]
        results = [
            f"coalesce({quoted(name)}, 0) AS {quoted(name)}" for name in count_columns
        ]
        for column in self.numeric:
            total, mean, minimum, maximum, count = (
                quoted(f"{column}_{s}") for s in STATISTICS
            )
            total_sql = f"coalesce(double({total}), 0D)"
            if self.scale is not None:
                # Decimals cannot represent NaN or infinity, so recover them from the min and max.
                bounds_sql = f"{minimum} + {maximum}"
                total_sql = (
                    f"if(abs({bounds_sql}) >= double('inf'), {bounds_sql}, {total_sql})"
                )
            results += [
                f"{total_sql} AS {total}",
                f"coalesce(try_divide({total_sql}, {count}), 0D) AS {mean}",
                minimum,
                maximum,
                f"coalesce({count}, 0) AS {count}",
            ]
        return results


PERSON_PROFILE = ProfileSpec(text=("name",), numeric=("age", "salary"))
