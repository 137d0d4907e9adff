"""Temporal splits by deal date, so a model is always evaluated on sales later than its training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from deedmark.audit import raise_on_failures
from deedmark.ml.features import TARGET
from deedmark.operators.reshape import explode_records
from deedmark.scope import MONTHS, Period
from deedmark.sources.storage import checkpoint_dataframe


def split_name(periods: Mapping[str, Period]) -> Column:
    """Return the name of the period that contains each row's deal date."""
    return F.coalesce(
        *(F.when(period.holds_deal(), name) for name, period in periods.items())
    )


def split_summary(df: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Compute the row count and date range of every split, including empty ones, in a single scan.

    `n_misplaced` counts the rows that are not in exactly one split, and is the same on every output row.
    """
    conditions = {
        name: period.holds_deal().eqNullSafe(True) for name, period in periods.items()
    }
    n_matching_splits = sum(in_split.cast("int") for in_split in conditions.values())
    return df.agg(
        explode_records(
            {
                "split": name,
                "n_rows": F.count_if(in_split),
                "first_date": F.min(F.when(in_split, F.col("deal_date"))),
                "last_date": F.max(F.when(in_split, F.col("deal_date"))),
                "n_misplaced": F.count_if(n_matching_splits != 1),
            }
            for name, in_split in conditions.items()
        )
    )


def split_failures(summary_rows: Sequence[Row]) -> list[str]:
    """Return validation failure messages for the collected rows of a `split_summary`."""
    failures = [
        f"the {row.split} set is empty" for row in summary_rows if not row.n_rows
    ]
    if summary_rows[0].n_misplaced:
        failures.append(
            f"{summary_rows[0].n_misplaced} rows are not in exactly one set"
        )
    for earlier, later in pairwise(row for row in summary_rows if row.n_rows):
        if earlier.last_date >= later.first_date:
            failures.append(
                f"the {earlier.split} set does not end before the {later.split} set starts"
            )
    return failures


def require_valid_split(df: DataFrame, periods: Mapping[str, Period]) -> None:
    """Raise unless the splits are non-empty, cover every row exactly once and are in chronological order."""
    raise_on_failures(
        split_failures(split_summary(df, periods).collect()), "split by time"
    )


@dataclass(frozen=True)
class Holdout:
    """One held-out month for evaluation, with all earlier months as training data."""

    train: DataFrame
    held_out: DataFrame
    n_train: int
    n_held_out: int


@dataclass(frozen=True)
class ModelData:
    """Model input, read once and checkpointed for reuse across fits. The target column is `actual_value`."""

    rows: DataFrame
    month_sizes: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        checkpointed_df = checkpoint_dataframe(
            df.withColumnRenamed(TARGET, "actual_value")
        )
        return cls(
            checkpointed_df,
            dict.fromkeys(MONTHS, 0)
            | dict(checkpointed_df.groupBy("deal_month").count().collect()),
        )

    @property
    def n_rows(self) -> int:
        return sum(self.month_sizes.values())

    def sizes_at(self, month: int) -> tuple[int, int]:
        """Return the row counts before and within the given month."""
        return (
            sum(self.month_sizes[prior_month] for prior_month in range(1, month)),
            self.month_sizes[month],
        )

    def hold_out(self, month: int) -> Holdout:
        sizes = self.sizes_at(month)
        failures = [
            f"the {name} set is empty"
            for name, size in zip(("training", "held-out"), sizes)
            if not size
        ]
        raise_on_failures(failures, f"split at month {month}")
        deal_month = F.col("deal_month")
        return Holdout(
            self.rows.filter(deal_month < month),
            self.rows.filter(deal_month == month),
            *sizes,
        )
