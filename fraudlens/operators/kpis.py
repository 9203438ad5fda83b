"""Executive KPIs: the one-row summary published as a view, the same row per month, and the
dashboard's core measures by any grouping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions import timeparts
from fraudlens.functions.measures import (
    Measure,
    aggregate,
    count_if,
    count_rows,
    exact_mean,
    exact_sum,
    exposure,
    fraud_count,
    rate,
)

KPI_VIEW = "vw_fraud_kpis"


def kpi_measures(txns: DataFrame) -> list[Measure]:
    """Measures of the KPI row. NULL labels and flags count as not matching."""
    is_fraud = F.col("fraud") == 1
    return [
        count_rows("total_txns"),
        fraud_count("total_fraud"),
        rate(part="total_fraud", whole="total_txns"),
        exact_sum("amount", "total_volume"),
        exposure("total_fraud_exposure"),
        exact_mean(txns, "amount", 2, "avg_fraud_amount", where=is_fraud),
        exact_mean(txns, "amount", 2, "avg_legit_amount", where=F.col("fraud") == 0),
        exact_mean(txns, "ip_risk_score", 4, "avg_ip_risk_score"),
        count_if(is_fraud & (F.col("cross_border") == F.lit(True)), "cross_border_frauds"),
        count_if(is_fraud & (F.col("card_present") == F.lit(False)), "cnp_frauds"),
    ]


def fraud_kpis(txns: DataFrame) -> DataFrame:
    """One row: volumes, frauds, rate, exposure, mean fraud and legitimate amounts, flag counts."""
    return aggregate(txns, [], kpi_measures(txns))


def publish_kpi_view(txns: DataFrame, spark: SparkSession | None = None, name: str = KPI_VIEW) -> DataFrame:
    """Publish the KPI row as a view and return it read back through the view.

    The view stores the plan, not the numbers: every read recomputes the row from the table.
    """
    spark = spark or txns.sparkSession
    fraud_kpis(txns).createOrReplaceTempView(name)
    return spark.table(name)


def monthly_kpis(txns: DataFrame) -> DataFrame:
    """The KPI row per calendar month of the wall-clock timestamp (NULL month its own row)."""
    df = txns.withColumn("month", timeparts.month_start())
    return aggregate(df, ["month"], kpi_measures(txns)).orderBy(F.col("month").asc_nulls_first())


def core_measures(txns: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The dashboard's core measures per group of ``by`` (the whole table when empty).

    total_transactions, fraud_count, fraud_rate_pct, fraud_exposure (NULL for a slice with no
    fraud, as a filtered sum), and the mean night ratio of fraud and legitimate rows.
    """
    by = by or []
    out = aggregate(txns, by, [
        count_rows("total_transactions"),
        fraud_count(),
        rate(whole="total_transactions"),
        exposure("fraud_exposure", zero_if_empty=False),
        exact_mean(txns, "night_ratio_30d", 4, "avg_night_ratio_fraud", where=F.col("fraud") == 1),
        exact_mean(txns, "night_ratio_30d", 4, "avg_night_ratio_legit", where=F.col("fraud") == 0),
    ])
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in by]) if by else out


def core_measures_by_currency(txns: DataFrame) -> DataFrame:
    """Core measures per transaction currency (amounts are never converted)."""
    return core_measures(txns, ["currency"])


def with_usd_rate(daily: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """``daily`` (rows of a ``currency`` and ``day``) with the latest USD ``rate`` published up to that day, or null."""
    later = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    rates = fx_rates.select(
        F.col("currency").alias("of"), "rate_date", later.alias("until"), F.col("usd_per_unit").cast("decimal(17,10)").alias("rate")
    )
    valid = (F.col("day") >= F.col("rate_date")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return daily.join(rates, (F.col("currency") == F.col("of")) & valid, "left").drop("of")


def currency_exposure_converted(txns: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per currency: frauds, their amount, and that amount in USD at the latest rate up to each one's day.

    Frauds are summed per currency and day before they meet the rates, so the join never sees more than
    one row per day of a currency, however many transactions it holds. Frauds without a rate (no
    currency, no time, or none published yet) are counted apart. Sums are exact and rounded half-up once.
    """
    is_fraud = F.col("fraud") == 1
    day = F.when(is_fraud, F.to_date("local_timestamp")).alias("day")
    daily = txns.groupBy("currency", day).agg(
        F.count(F.when(is_fraud, F.lit(1))).alias("frauds"),
        F.coalesce(F.sum(F.when(is_fraud, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("exposure"),
    )
    rated = with_usd_rate(daily, fx_rates)
    open_row = F.col("rate").isNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.round(F.sum(value), 2), F.lit(0)).cast("decimal(38,2)")

    return rated.groupBy("currency").agg(
        F.sum("frauds").alias("fraud_count"),
        total(F.col("exposure")).alias("fraud_exposure"),
        total(F.col("exposure") * F.col("rate")).alias("fraud_exposure_usd"),
        F.coalesce(F.sum(F.when(open_row, F.col("frauds"))), F.lit(0)).alias("unconverted_frauds"),
        total(F.when(open_row, F.col("exposure"))).alias("unconverted_exposure"),
    )
