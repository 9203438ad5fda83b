"""Jobs that store their results: the scored transaction table, learned rule sets and the dashboard tables.

Each run writes to a new folder under the session's shared folder and returns what it wrote,
read back from storage. Daily device summaries are kept for later runs over the same transactions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import dashboard, device_overlap, learned_rules, scoring
from fraudlens.session import fresh_path, work_path
from fraudlens.sources import store
from fraudlens.sources.tables import card_txns, risk_rules, risk_tiers, table_path


def store_scores(spark: SparkSession, txns: DataFrame, rules: DataFrame, tiers: DataFrame, path: str,
                 rule_set: str = "script") -> DataFrame:
    """Score every transaction, write the scored table as Parquet and return it read back."""
    scoring.risk_scores(txns, rules, tiers, rule_set).write.parquet(path)
    return spark.read.parquet(path)


def score_and_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every transaction with the script rule set and store the scored table."""
    return store_scores(spark, card_txns(spark, base_dir), risk_rules(spark, base_dir), risk_tiers(spark, base_dir),
                        fresh_path(spark, "scored_txns"))


def store_learned_rules(spark: SparkSession, txns: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Learn a rule set and its tiers, write them under ``root`` as ``risk_rules`` and ``risk_tiers``, and return both read back."""
    rules = learned_rules.learn_rules(txns)
    paths = [store.join_path(root, name) for name in ("risk_rules", "risk_tiers")]
    for table, path in zip((rules, learned_rules.tier_limits(txns, rules)), paths):
        table.coalesce(1).write.parquet(path)
    return spark.read.parquet(paths[0]), spark.read.parquet(paths[1])


def learned_rule_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules learned from earlier labelled transactions, stored with their tiers in the form of the rule tables."""
    return store_learned_rules(spark, card_txns(spark, base_dir), fresh_path(spark, "learned_rules"))[0]


def refresh_dashboard(spark: SparkSession, txns: DataFrame, rules: DataFrame, tiers: DataFrame, root: str,
                      parallel: int = 4) -> DataFrame:
    """Write every dashboard table under ``root``; returns one row per table: name, rows, path.

    The tables are independent small aggregations, so up to ``parallel`` of their jobs are
    submitted at once and share the executors instead of running one after another.
    """
    tables = dashboard.dashboard_tables(txns, rules, tiers)
    written = [(name, store.join_path(root, name)) for name in tables]

    def write(item: tuple[str, str]) -> None:
        name, path = item
        tables[name].write.parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, written))
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table_name"), "rows", F.lit(p).alias("path")) for n, p in written]
    return reduce(DataFrame.unionByName, counts)


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild every table behind the two dashboard pages from the typed table."""
    return refresh_dashboard(spark, card_txns(spark, base_dir), risk_rules(spark, base_dir), risk_tiers(spark, base_dir),
                             fresh_path(spark, "dashboard"))


#: The periods that the overlap report compares.
EARLIER_QUARTER = (date(2024, 7, 1), date(2024, 9, 30))
LATER_QUARTER = (date(2024, 10, 1), date(2024, 12, 31))


def merchant_device_overlap(spark: SparkSession, base_dir: str, first: tuple[date, date] = EARLIER_QUARTER,
                            second: tuple[date, date] = LATER_QUARTER) -> DataFrame:
    """Per merchant, the devices seen in each of two periods and in both.

    Stores a summary per merchant and day once; any later question about the same transactions is answered from those.
    """
    location = work_path(spark, "merchant_devices", store.input_files_key(spark, table_path(base_dir, "card_txns")))
    daily = store.write_once(spark, location, lambda: device_overlap.daily_devices(card_txns(spark, base_dir)))
    return device_overlap.device_overlap(daily, first, second)
