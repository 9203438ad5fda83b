"""End-to-end jobs: each reads the tables it needs from a folder and returns its result.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds ``card_txns.parquet``,
``txn_export.parquet``, ``risk_rules.parquet`` and ``risk_tiers.parquet``.
"""
