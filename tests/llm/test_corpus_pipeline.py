"""Every stage of the corpus pipeline, on made-up texts with nulls, repeated rows and ids used twice."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_RANDOM = np.random.default_rng(8)


def _prose(words: int, letters: str = "abdeilmnorstu") -> str:
    return " ".join("".join(_RANDOM.choice(list(letters), 5)) for _ in range(words))


ITEM, COPIED = _prose(20), _prose(60)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """A folder with 200 plain documents, of which 40 hold made-up insults, and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, _prose(40) + (" zonk blarg zonk" if i < 40 else ""), "xx", f"s{i % 3}", 0) for i in range(200)]
    rows += [(1000, None, None, None, None), (1001, "", "xx", "s0", 0), (1002, "?! 123", "xx", "s0", 0), (None, "?!", None, None, 0)]
    rows += [(None, _prose(30) + " zonk blarg zonk blarg", None, "s1", 0), (None, _prose(30), None, None, 0), (50, _prose(30), "xx", "s1", 0)]
    rows += [(1010, COPIED, "xx", "s0", 0), (1011, COPIED, "xx", "s1", 0), (1011, COPIED, "xx", "s1", 0), (1012, COPIED + " more", None, "s2", 0)]
    rows += [(1020, f"{_prose(9)} {ITEM} {_prose(9)}", "xx", "s0", 0), (None, f"{_prose(9)} {ITEM}", "xx", "s0", 0)]
    tables = {
        "documents": spark.createDataFrame(rows, SCHEMA), "benchmark": spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string"),
        "labels": spark.createDataFrame([(i, 1, int(i < 40)) for i in range(200)] + [(1001, None, None)], "doc_id long, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _stage(spark, base, name, rows=None):
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs if rows is None else rows, base)
    assert kept.columns[:5] == docs.columns and (name == "source mix" or kept.columns == docs.columns)
    return kept


def _gone(spark, base, name) -> list[tuple]:
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    return sorted((tuple(r)[:2] for r in docs.exceptAll(_stage(spark, base, name)).collect()), key=str)


def test_texts_without_a_language_go(spark, base):
    assert [(i, t) for i, t in _gone(spark, base, "language")] == [(1000, None), (1001, ""), (1002, "?! 123"), (None, "?!")]


def test_toxic_texts_go_also_without_an_id(spark, base):
    gone = _gone(spark, base, "toxicity")
    assert all("zonk" in text for _, text in gone) and len(gone) >= 39 and any(i is None for i, _ in gone)


def test_one_of_each_group_stays(spark, base):
    assert [i for i, _ in _gone(spark, base, "near duplicates")] == [1011, 1011, 1012]


def test_benchmark_passages_go_also_without_an_id(spark, base):
    assert [i for i, _ in _gone(spark, base, "benchmark")] == [1020, None]


def test_the_mix_has_texts_and_copies(spark, base):
    mix = _stage(spark, base, "source mix")
    assert mix.where("text is null or copies < 1 or taken != copies * size").isEmpty()
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    assert mix.select(docs.columns).subtract(docs).isEmpty()
    words = docs.agg(F.sum(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")))).first()[0]
    assert abs(mix.agg(F.sum("taken")).first()[0] - words) < 0.05 * words


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, base, name):
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    assert _stage(spark, base, name, docs.limit(0)).count() == 0
