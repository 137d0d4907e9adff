"""Single-pass approximate profiling for quick exploration of very large inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.functions import rules
from deedmark.functions.postal import cep_prefix
from deedmark.operators.reshape import explode_records
from deedmark.operators.sales import read_purchases
from deedmark.plans.profiling.profiles import QUANTILE_PERMILLES, PREFIX_LENGTHS
from deedmark.scope import ALL_MONTHS, DEFAULT_SCOPE, MONTHS, Scope

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute approximate quantiles of price, area and price per m² in a single scan.

    Each quantile is an observed value within 0.01% of the target rank. The counts are exact.
    """
    measures = {
        "declared_value": F.col("declared_value"),
        "built_area": F.col("built_area"),
        "value_m2": rules.safe_value_m2(),
    }
    probabilities = [permille / 1000 for permille in QUANTILE_PERMILLES]
    measure_quantiles = explode_records(
        {
            "metric": name,
            "n_values": F.count(value),
            "ladder": F.percentile_approx(value, probabilities, QUANTILE_ACCURACY),
        }
        for name, value in measures.items()
    )
    return (
        read_purchases(spark, data_dir, scope)
        .agg(measure_quantiles)
        .select(
            "*", F.posexplode(F.lit(list(QUANTILE_PERMILLES))).alias("rung", "permille")
        )
        .select(
            "metric", "permille", "n_values", F.get("ladder", "rung").alias("quantile")
        )
    )


def approx_location_counts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate distinct counts of postal codes, prefixes and districts per payment month and overall.

    Month 0 is the total over all purchases and is present even for empty input. Its estimates come
    from merging the monthly sketches, so each purchase is sketched only once.
    """
    cep = F.col("cep")
    payment_month = F.col("source_month")
    locations = {f"n_cep{length}": cep_prefix(cep, length) for length in PREFIX_LENGTHS}
    locations |= {"n_cep": cep, "n_districts": F.col("district")}
    # Hash values first: HLL sketches ignore empty strings, which must count as a distinct district.
    sketches = [
        F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, value in locations.items()
    ]
    rollup_months = F.array_compact(
        F.array(F.when(payment_month.isin(*MONTHS), payment_month), F.lit(ALL_MONTHS))
    )
    zero_row = spark.range(1).select(
        F.lit(ALL_MONTHS).cast("tinyint").alias("source_month"),
        F.lit(0).alias("n_sales"),
    )
    return (
        read_purchases(spark, data_dir, scope)
        .groupBy(payment_month)
        .agg(F.count("*").alias("n_sales"), *sketches)
        .withColumn("source_month", F.explode(rollup_months.cast("array<tinyint>")))
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy(payment_month)
        .agg(
            F.sum("n_sales").alias("n_sales"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in locations
            ),
        )
    )
