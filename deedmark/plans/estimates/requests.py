"""Estimate request validation that does not require a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.operators.requests import checked_requests, once_per_request
from deedmark.operators.sales import read_valid_sales
from deedmark.scope import DEFAULT_SCOPE, Scope
from deedmark.sources.tables import read_table


def validate_requests(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each request's validation outcome, normalised postal code and building age.

    The outcome is `ok` or the first failed check: `pattern`, `cep`, `area`, `year` or `fraction`.
    """
    validated_df = checked_requests(
        read_table(spark, data_dir, "estimate_requests"), scope
    )
    return once_per_request(
        validated_df, "outcome", "cep_digits", "cep_display", "cep4", "age"
    )


def unseen_prefix_requests(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Find requests for postal prefixes with no valid sales, where estimates are least reliable."""
    validated_df = checked_requests(
        read_table(spark, data_dir, "estimate_requests"), scope
    )
    # There are only about 10,000 possible four-character prefixes, so they are always safe to broadcast.
    known_prefixes_df = F.broadcast(
        read_valid_sales(spark, data_dir, scope, processed_path)
        .select("cep4")
        .distinct()
    )
    return once_per_request(
        validated_df.dropna(subset="cep4").join(known_prefixes_df, "cep4", "left_anti"),
        "cep4",
    )
