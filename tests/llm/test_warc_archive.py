"""WARC archives: exact round trips of pages made up for the tests, with records and magic words inside payloads."""

import base64
import gzip
import hashlib
import os
from pathlib import Path

import pytest

from fraudlens.llm.queries import archived_pages
from fraudlens.llm.warc_archive import MAGIC, archived_payloads, read_warc, write_warc
from fraudlens.session import shared_dir

INNER = f"{MAGIC}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAYLOADS = ["", None, "plain", "é" * 700, MAGIC, f"a{MAGIC}b", INNER, INNER * 300, f"x{INNER * 3}{MAGIC}", "\r\n\r\n", "\r\n\r\n" + INNER]


def _pages(spark, copies: int):
    rows = [(10 * k + i, f"http://example.org/{i}\r\nX: y" if i % 2 else None, p, "ignored") for k in range(copies) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame([*rows, (None, None, "plain", ""), (None, "u", "nobody's", "")], "page_id long, url string, html string, file string")


def _expected(pages) -> list[tuple]:
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    first: dict[bytes, int] = {}
    for page, payload in rows:
        if page is not None:
            first[payload] = min(first.get(payload, page), page)
    out = []
    for page, payload in rows:
        refers_to = first.get(payload)
        kind = "response" if refers_to in (None, page) else "revisit"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((page, len(payload), digest, kind, refers_to if kind == "revisit" else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_bytes", ["128m", "3001", "777"])
def test_pages_come_back_however_files_are_cut(spark, scratch, part_bytes):
    pages = _pages(spark, 5)
    write_warc(pages.coalesce(2), os.path.join(scratch, "warc"))
    before = {name: spark.conf.get(f"spark.sql.files.{name}") for name in ("maxPartitionBytes", "openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found = archived_payloads(read_warc(spark, os.path.join(scratch, "warc"))).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(f"spark.sql.files.{name}", value)
    assert sorted((tuple(r)[:5] for r in found), key=str) == _expected(pages)


def test_archived_pages_take_less_room_than_their_text(spark, scratch):
    pages = _pages(spark, 5).unionByName(spark.range(1000, 1400).selectExpr("id page_id", "'u' url", "repeat(concat('<p>made up ', id, '</p>'), 100) html", "'' file"))
    pages.write.parquet(os.path.join(scratch, "pages.parquet"))
    folder = Path(shared_dir(spark)) / "tables" / "warc"
    before = set(folder.glob("run-*/part-*"))
    found = archived_pages(spark, scratch).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == _expected(pages)
    files = set(folder.glob("run-*/part-*")) - before
    assert all(gzip.open(file).read(len(MAGIC)) in (MAGIC.encode(), b"") for file in files)
    assert sum(file.stat().st_size for file in files) < sum(len(r.html or "") for r in pages.collect()) / 2


def test_damaged_and_cut_records_are_left_out(spark, scratch):
    good = f"{MAGIC}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    files = {
        "cut": good * 2 + good[:-6], "damaged": good + good.replace("3", "4") + good, "no_length": good + f"{MAGIC}WARC-Type: x\r\n\r\n" + good,
        "no_record": "text " + good, "empty": "", "whole": good * 3,
    }
    for name, text in files.items():
        folder = os.path.join(scratch, name)
        os.mkdir(folder)
        with open(os.path.join(folder, "a.warc"), "w", newline="") as file:
            file.write(text)
    counts = {name: [r.block for r in read_warc(spark, os.path.join(scratch, name)).collect()] for name in files}
    assert counts == {"cut": ["abc"] * 2, "damaged": ["abc"], "no_length": ["abc"], "no_record": [], "empty": [], "whole": ["abc"] * 3}


def test_empty_table(spark, scratch):
    write_warc(_pages(spark, 1).limit(0), os.path.join(scratch, "warc"))
    assert read_warc(spark, os.path.join(scratch, "warc")).count() == 0
