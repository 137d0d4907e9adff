"""Field completeness and purchase frequencies by district, building pattern and postal prefix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.functions.arithmetic import percentage
from deedmark.functions.postal import cep_prefix
from deedmark.operators.ranking import with_row_index, top_n
from deedmark.operators.reshape import explode_records
from deedmark.operators.sales import read_purchases
from deedmark.scope import DEFAULT_SCOPE, Scope

KEY_FIELDS = (
    "declared_value",
    "built_area",
    "district",
    "pattern_code",
    "built_year",
    "ideal_fraction",
)
# Keywords indicating that a tower, block or building name was entered in the district field.
BUILDING_KEYWORDS = ("TORRE", "BLOCO", "EDIFICIO", "EDIFÍCIO", "APTO", "APART", "COND")
SMALL_GROUP_THRESHOLDS = (5, 10, 20, 50)
TOP_DISTRICTS = 15
TOP_BUILDING_NAMES = 50
TOP_PREFIXES = 20


def compute_completeness(sales: DataFrame) -> DataFrame:
    total = F.count("*")
    field_stats = explode_records(
        {
            "column_name": name,
            "n_filled": F.count(name),
            "n_null": total - F.count(name),
            "filled_pct": F.zeroifnull(percentage(F.count(name), total)),
        }
        for name in KEY_FIELDS
    )
    return sales.agg(field_stats)


def field_completeness(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the completeness of each key field. Zeros and blank strings count as populated."""
    return compute_completeness(read_purchases(spark, data_dir, scope))


def _count_sales_by(sales: DataFrame, *keys: Column | str) -> DataFrame:
    return sales.groupBy(*keys).agg(F.count("*").alias("n_sales"))


def top_districts_by_sales(sales: DataFrame, length: int = TOP_DISTRICTS) -> DataFrame:
    return top_n(
        _count_sales_by(sales.dropna(subset="district"), "district"),
        [F.desc("n_sales"), "district"],
        length,
    )


def top_districts(
    spark: SparkSession,
    data_dir: str,
    length: int = TOP_DISTRICTS,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the districts with the most purchases, grouped by raw, unnormalized name."""
    return top_districts_by_sales(read_purchases(spark, data_dir, scope), length)


def building_like_districts(
    sales: DataFrame, length: int = TOP_BUILDING_NAMES
) -> DataFrame:
    return top_districts_by_sales(
        sales.filter(F.upper("district").rlike("|".join(BUILDING_KEYWORDS))), length
    )


def suspicious_districts(
    spark: SparkSession,
    data_dir: str,
    length: int = TOP_BUILDING_NAMES,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the most frequent district names that look like a tower, block or building.

    These values are why the model uses the postal prefix for location instead of this free-text field.
    """
    return building_like_districts(read_purchases(spark, data_dir, scope), length)


def ranked_patterns(sales: DataFrame) -> DataFrame:
    counts = _count_sales_by(sales, "pattern_code", "pattern_desc")
    ranked = with_row_index(
        counts, [F.desc("n_sales"), "pattern_code", "pattern_desc"], "position"
    )
    return ranked.select(
        (F.col("position") + 1).cast("int").alias("place"), *counts.columns
    )


def pattern_counts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank each (building pattern, description) pair by purchase count, exposing spelling variants."""
    return ranked_patterns(read_purchases(spark, data_dir, scope))


def top_prefixes_by_sales(sales: DataFrame, length: int = TOP_PREFIXES) -> DataFrame:
    counts = _count_sales_by(sales, cep_prefix(F.col("cep"), 3).alias("cep3"))
    return top_n(counts, [F.desc("n_sales"), "cep3"], length)


def top_postal_prefixes(
    spark: SparkSession,
    data_dir: str,
    length: int = TOP_PREFIXES,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the three-digit postal prefixes with the most purchases. Null codes form one group."""
    return top_prefixes_by_sales(read_purchases(spark, data_dir, scope), length)


def prefix_support(sales: DataFrame) -> DataFrame:
    """Summarize group sizes by four-digit prefix. At about 10,000 groups at most, Spark's in-memory median is safe."""
    group_size = F.col("n_sales")
    return _count_sales_by(sales, cep_prefix(F.col("cep"))).agg(
        F.count("*").alias("n_groups"),
        F.min(group_size).alias("min_size"),
        F.median(group_size).alias("median_size"),
        F.avg(group_size).alias("mean_size"),
        F.max(group_size).alias("max_size"),
        *(
            F.count_if(group_size < threshold).alias(f"under_{threshold}")
            for threshold in SMALL_GROUP_THRESHOLDS
        ),
    )


def prefix_group_sizes(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarize purchase counts per four-digit prefix and count the prefixes below each size threshold."""
    return prefix_support(read_purchases(spark, data_dir, scope))
