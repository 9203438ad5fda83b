"""Loading, validating and streaming raw export rows, checked against batch computations."""

import os
import shutil

import pytest
from fraudlens.sources.tables import  txn_export


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return txn_export(spark, sf001)


@pytest.fixture()
def landing(sf001, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    shutil.copy(os.path.join(sf001, "txn_export.parquet"), os.path.join(folder, "txn_export_part1.parquet"))
    return folder


def test_stored_tables_do_not_depend_on_the_application(spark):
    from fraudlens.session import work_path

    assert work_path(spark, "t") == spark.sparkContext.getConf().get("spark.checkpoint.dir") + "/tables/t"
