"""Schemas of the four tables and readers for a folder that holds them as Parquet.

Reads declare their schema, so no file is opened to infer it and a drifted file fails loudly.
Column pruning and filter pushdown reach the Parquet scan through Catalyst as usual.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(10, 4)

# The typed transaction table: 38 columns in this order.
TXN_FIELDS: list[tuple[str, T.DataType]] = [
    ("txn_id", T.LongType()),
    ("device_id", T.StringType()),
    ("merchant_id", T.StringType()),
    ("mcc", T.StringType()),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("local_timestamp", T.TimestampNTZType()),
    ("payment_channel", T.StringType()),
    ("merchant_country", T.StringType()),
    ("card_present", T.BooleanType()),
    ("card_entry_mode", T.StringType()),
    ("auth_result", T.StringType()),
    ("tokenised", T.BooleanType()),
    ("pin_verif_method", T.StringType()),
    ("auth_characteristics", T.StringType()),
    ("message_type", T.StringType()),
    ("recurring_flag", T.StringType()),
    ("cross_border", T.BooleanType()),
    ("ip_risk_score", RATIO),
    ("card_activation_age", T.IntegerType()),
    ("mean_amount_30d", MONEY),
    ("std_amount_30d", MONEY),
    ("max_amount_30d", MONEY),
    ("decline_rate_30d", RATIO),
    ("night_ratio_30d", RATIO),
    ("online_share_7d", RATIO),
    ("device_diversity_30d", T.IntegerType()),
    ("mcc_entropy_30d", RATIO),
    ("txn_count_recent", T.IntegerType()),
    ("txn_count_total", T.IntegerType()),
    ("distinct_merchants_7d", T.IntegerType()),
    ("chargebacks_365d", T.IntegerType()),
    ("distinct_countries_30d", T.IntegerType()),
    ("days_since_last_txn", T.IntegerType()),
    ("credit_util_today", RATIO),
    ("spending_trend", RATIO),
    ("term_location", T.StringType()),
    ("fraud", T.IntegerType()),
]
TXN_SCHEMA = T.StructType([T.StructField(n, t, n != "txn_id") for n, t in TXN_FIELDS])
TXN_COLUMNS = [n for n, _ in TXN_FIELDS]

# Columns of the raw export that are text in the export but typed in the table.
FLAG_COLUMNS = ["card_present", "tokenised", "cross_border"]

# The raw export: two landing columns, then 36 columns as exported (compound texts ip_risk and
# txn_counts in place of ip_risk_score and the two counts).
EXPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("export_file", T.StringType()),
    ("exported_at", T.TimestampType()),
    ("device_id", T.StringType()),
    ("merchant_id", T.StringType()),
    ("mcc", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("local_timestamp", T.TimestampNTZType()),
    ("payment_channel", T.StringType()),
    ("merchant_country", T.StringType()),
    ("card_present", T.StringType()),
    ("card_entry_mode", T.StringType()),
    ("auth_result", T.StringType()),
    ("tokenised", T.StringType()),
    ("pin_verif_method", T.StringType()),
    ("auth_characteristics", T.StringType()),
    ("message_type", T.StringType()),
    ("recurring_flag", T.StringType()),
    ("cross_border", T.StringType()),
    ("ip_risk", T.StringType()),
    ("card_activation_age", T.LongType()),
    ("mean_amount_30d", T.DoubleType()),
    ("std_amount_30d", T.DoubleType()),
    ("max_amount_30d", T.DoubleType()),
    ("decline_rate_30d", T.DoubleType()),
    ("night_ratio_30d", T.DoubleType()),
    ("online_share_7d", T.DoubleType()),
    ("device_diversity_30d", T.LongType()),
    ("mcc_entropy_30d", T.DoubleType()),
    ("txn_counts", T.StringType()),
    ("distinct_merchants_7d", T.LongType()),
    ("chargebacks_365d", T.LongType()),
    ("distinct_countries_30d", T.LongType()),
    ("days_since_last_txn", T.LongType()),
    ("credit_util_today", T.DoubleType()),
    ("spending_trend", T.DoubleType()),
    ("term_location", T.StringType()),
    ("fraud", T.LongType()),
]
EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_FIELDS])
EXPORT_COLUMNS = [n for n, _ in EXPORT_FIELDS]

# Authorisation requests as they arrive, before a card's history is summed up for the typed table.
AUTHS_SCHEMA = T.StructType([
    T.StructField("auth_id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("mcc", T.StringType()),
    T.StructField("merchant_country", T.StringType()),
    T.StructField("payment_channel", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("approved", T.BooleanType()),
])

RULES_SCHEMA = T.StructType([
    T.StructField("rule_set", T.StringType()),
    T.StructField("signal", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("threshold", RATIO),
    T.StructField("match_values", T.ArrayType(T.StringType())),
    T.StructField("points", T.IntegerType()),
])
TIERS_SCHEMA = T.StructType([
    T.StructField("rule_set", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("min_score", T.IntegerType()),
])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def card_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed, labelled transaction table."""
    return read_parquet(spark, table_path(base_dir, "card_txns"), TXN_SCHEMA)


def txn_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw export rows as they landed, read with the declared export schema."""
    return read_parquet(spark, table_path(base_dir, "txn_export"), EXPORT_SCHEMA)


def card_auths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authorisation requests; a request can be delivered several times, always unchanged."""
    return read_parquet(spark, table_path(base_dir, "card_auths"), AUTHS_SCHEMA)


def risk_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(base_dir, "risk_rules"), RULES_SCHEMA)


def risk_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(base_dir, "risk_tiers"), TIERS_SCHEMA)


# CSV layout of raw exports: a header row, quotes escaped by doubling, spaces kept as exported,
# microsecond timestamps.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw export rows from Parquet or CSV files (with a header row), always with the declared schema.

    CSV text is parsed into the declared types by the reader; an unquoted empty field is NULL and
    a quoted empty field is empty text, so a CSV round trip keeps both.
    """
    if fmt == "parquet":
        return read_parquet(spark, path, EXPORT_SCHEMA)
    if fmt == "csv":
        return (spark.read.schema(EXPORT_SCHEMA).options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
                .option("multiLine", "true").csv(path))
    raise ValueError(f"unsupported export format {fmt!r}; use 'parquet' or 'csv'")


def write_export_csv(raw: DataFrame, path: str) -> None:
    """Write raw export rows as CSV with a header, the layout :func:`read_export` reads."""
    raw.write.options(**CSV_OPTIONS).csv(path)
