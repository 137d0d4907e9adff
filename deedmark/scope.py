"""The market segment and date ranges covered by an analysis."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = tuple(range(1, 13))
# Portuguese month abbreviations, as used in sheet names and reports.
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)
# Sentinel month number for the total over all months.
ALL_MONTHS = 0

VALIDATION_MONTH = 11
TEST_MONTH = 12
BACKTEST_MONTHS = (7, 8, 9, 10, 11)


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def holds_deal(self) -> Column:
        """Return a `deal_date` filter for the period, using plain bounds to allow Parquet predicate pushdown."""
        return (F.col("deal_date") >= self.start) & (F.col("deal_date") < self.end)

    def holds_sale(self) -> Column:
        """Return the period filter for processed sales, bounding `deal_month` for partition pruning where possible."""
        if self.start.year != self.last_day.year:
            return self.holds_deal()
        return self.holds_deal() & F.col("deal_month").between(
            self.start.month, self.last_day.month
        )


@dataclass(frozen=True)
class Scope:
    """Criteria for selecting sales from the guides, and minimum thresholds for a plausible declared price."""

    year: int = 2025
    nature: str = "1.Compra e venda"
    use_code: int = 20
    min_value_m2: float = 100.0
    min_ref_ratio: float = 0.1

    def months(self, first_month: int, last_month: int) -> Period:
        """Return the period from `first_month` to `last_month` of the year, inclusive."""
        return Period(
            date(self.year, first_month, 1),
            date(self.year + last_month // 12, last_month % 12 + 1, 1),
        )

    @property
    def whole_year(self) -> Period:
        return self.months(1, 12)

    @property
    def before_test(self) -> Period:
        """The period available for model selection, which excludes the test month."""
        return self.months(1, TEST_MONTH - 1)

    @property
    def selection_splits(self) -> dict[str, Period]:
        return {
            "train": self.months(1, VALIDATION_MONTH - 1),
            "validation": self.months(VALIDATION_MONTH, VALIDATION_MONTH),
        }

    @property
    def splits(self) -> dict[str, Period]:
        """The training, validation and test periods, in chronological order."""
        return {**self.selection_splits, "test": self.months(TEST_MONTH, TEST_MONTH)}

    @property
    def sheet_names(self) -> list[str]:
        """The exact names of a workbook's monthly sheets, in calendar order."""
        return [f"{name.upper()}-{self.year}" for name in MONTH_NAMES]


DEFAULT_SCOPE = Scope()
