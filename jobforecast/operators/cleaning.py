"""Clean string-typed history tables and cast them for model training."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.functions.numbers import to_count, to_number
from jobforecast.functions.occupations import onet_broad, onet_detailed
from jobforecast.operators.events import JOB_KEY
from jobforecast.sources.tables import require_columns

# Fill value for missing numeric features.
MISSING_SENTINEL = 99999.0


def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to double. Unparseable and non-finite values become null."""
    require_columns(df, columns)
    return df.withColumns({name: to_number(F.col(name)) for name in columns})


def fill_missing(
    df: DataFrame, columns: Iterable[str], value: float = MISSING_SENTINEL
) -> DataFrame:
    """Fill null and NaN in numeric columns with a sentinel. String columns are unchanged."""
    return df.fillna(value, subset=list(columns))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and drop rows where any of them is missing or invalid."""
    return cast_numeric(df, columns).dropna(subset=list(columns))


def with_detailed_codes(df: DataFrame) -> DataFrame:
    """Truncate ``onetcode`` to the detailed occupation level used for categorical encoding."""
    return df.withColumn("onetcode", onet_detailed(F.col("onetcode")))


@dataclass(frozen=True)
class Label:
    """The target column. Labels are never imputed: rows without a valid label are rejected.

    With ``counts_only``, negative and fractional labels are also invalid, e.g. for a classifier.
    """

    name: str
    counts_only: bool = False

    def value(self) -> Column:
        """Return the label as a number, or null if it is invalid."""
        return (to_count if self.counts_only else to_number)(F.col(self.name))

    def usable(self, history: DataFrame, numeric_cols: Sequence[str] = ()) -> DataFrame:
        """Return rows with a valid label, with it cast and ``numeric_cols`` cast and imputed."""
        require_columns(history, [self.name])
        labelled = history.withColumn(self.name, self.value()).filter(
            F.col(self.name).isNotNull()
        )
        return fill_missing(cast_numeric(labelled, numeric_cols), numeric_cols)

    def unusable(self, history: DataFrame) -> DataFrame:
        """Return rows with a missing or invalid label, unchanged."""
        return history.filter(self.value().isNull())


PAID_LABEL = Label("applications")
PAID_COUNT_LABEL = Label("applications", counts_only=True)
PAID_MEASURES = ("cpa", "visits", "age", "num_sources")

SPEND_LABEL = Label("applicationspaid")
SPEND_MEASURES = ("spend", "visitsorganic", "age")
SPEND_TO_PAID_NAMES = {"applicationspaid": "applications", "visitsorganic": "visits"}


def clean_paid_history(history: DataFrame) -> DataFrame:
    """Return labelled CPA ads with imputed numeric features and detailed occupation codes."""
    return with_detailed_codes(PAID_LABEL.usable(history, PAID_MEASURES))


def clean_spend_history(history: DataFrame) -> DataFrame:
    """Return labelled ads from all channels with imputed numeric features.

    Columns are renamed to match the paid history.
    """
    broad_code = F.coalesce(
        onet_broad(F.col("onetcode")), F.lit(MISSING_SENTINEL)
    ).alias("onet_broad")
    return (
        SPEND_LABEL.usable(history, SPEND_MEASURES)
        .select(
            *JOB_KEY, SPEND_LABEL.name, *SPEND_MEASURES, broad_code, "state", "city"
        )
        .withColumnsRenamed(SPEND_TO_PAID_NAMES)
    )
