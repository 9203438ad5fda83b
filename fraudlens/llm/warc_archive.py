"""WARC archives: write pages as records, and read records back from archives of any size.

Writing stores each distinct payload once: the row with the smallest id is a ``response`` record, and the
others ``revisit`` records that refer to it.

Reading splits archives wherever the text ``WARC/1.0`` starts a line, so that many tasks can share one
file. That text can also stand inside a payload, so each such place is only a candidate. Its header says
where the record would end, hence where the next one would start. Tasks follow these links within their
part of a file; pointer jumping then follows them from the start of each file across its parts, doubling
the distance in every round. Only records on that chain exist. Parts that hold nothing else are read
as they are; in the others the pieces of each record are put together again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.session import checkpoint_dir

MAGIC = "WARC/1.0\r\n"
_BREAK = "\r\n"
_GAP = _BREAK * 2
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers have it: every 5 hexadecimal digits make 4 of these."""
    code = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(code, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), _BASE32_DIGITS, _BASE32)


def header_value(headers: str | Column, name: str) -> Column:
    """The value of the header field ``name``; null if there is none."""
    found = F.regexp_extract(headers, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1)
    return F.when(found != "", found)


def http_payload(block: str | Column) -> Column:
    """What follows the HTTP headers of a record's block."""
    block = F.col(block) if isinstance(block, str) else block
    return F.substring(block, F.length(F.substring_index(block, _GAP, 1)) + 5, F.length(block))


def _fields(**values: Column | str) -> Column:
    """Header lines; fields without a value are left out."""
    lines = [F.concat(F.lit(f"{name.replace('_', '-')}: "), F.lit(v) if isinstance(v, str) else v, F.lit(_BREAK)) for name, v in values.items()]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", compression: str = "none") -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) to WARC files in the new folder ``path``.

    A null ``html`` is an empty payload. Of rows with equal payloads, those with the smallest id are responses
    and the others revisits; rows without an id refer to the smallest one as well, and are responses
    where no row has an id. A null ``url`` leaves out its field, and control characters in it are escaped. Other
    columns are ignored. An empty table gives a folder without records. With the ``compression`` "gzip" the files take
    less room, and each is read by one task; a file holds what one task has written.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"), payload_digest(payload).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    rows = rows.join(first.where("copies > 1").drop("copies"), "digest", "left")

    is_revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}"), _fields(
        Content_Type="text/html; charset=utf-8", Content_Length=F.octet_length("payload").cast("string")), F.lit(_BREAK))
    block = F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("payload")))
    headers = _fields(
        WARC_Type=F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response")),
        WARC_Record_ID=F.coalesce(_urn(F.col("page_id")), F.lit("<urn:page:>")),
        WARC_Date=date,
        WARC_Target_URI=url,
        WARC_Profile=F.when(is_revisit, F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        WARC_Refers_To=F.when(is_revisit, _urn(F.col("first"))),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
        Content_Type="application/http; msgtype=response",
        Content_Length=F.octet_length("block").cast("string"),
    )
    records = rows.withColumn("block", block).select(F.concat(F.lit(MAGIC), headers, F.lit(_BREAK), F.col("block")).alias("record"))
    records.write.option("lineSep", _GAP).option("compression", compression).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text after each ``MAGIC`` (and before the first), with its file and the part of it that a task reads.

    ``size`` counts the piece's bytes with its magic, and ``jump`` those of the record that it would start.
    """
    text = spark.read.option("lineSep", MAGIC).text(path)
    headers = F.substring_index("value", _GAP, 1)
    length = header_value(headers, "Content-Length").try_cast("long")
    return text.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value",
        (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
        (F.octet_length(headers) + length + len(MAGIC) + 2 * len(_GAP)).alias("jump"),
    )


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(file, part, sizes, jumps) of the pieces of each part, in order; a jump of -1 leads nowhere."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    file, part, size = (table[c].to_numpy() for c in ("file", "part", "size"))
    jump = table["jump"].fill_null(-1).to_numpy()
    edges = np.flatnonzero((np.diff(file) != 0) | (np.diff(part) != 0)) + 1
    for a, b in zip([0, *edges], [*edges, len(file)]):
        if a < b:
            yield int(file[a]), int(part[a]), size[a:b], jump[a:b]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every candidate the first place behind its part that its chain of records reaches (null if it breaks off), from the part's start.

    One more row per part, without a place, has its bytes and says whether it holds whole records only.
    """
    for file, part, size, jump in _by_part(batches):
        ends = np.cumsum(size)
        starts, total = ends - size, int(ends[-1])
        leads = np.where(jump < 0, -1, starts + jump)
        place = np.searchsorted(starts, leads)
        inside = (leads >= 0) & (leads < total)
        lost = inside & (starts[np.minimum(place, len(starts) - 1)] != leads)
        leads[lost] = -1
        for k in np.flatnonzero(inside & ~lost)[::-1]:
            leads[k] = leads[place[k]]
        is_record = jump >= 0
        # The first piece of a file is what stands before its first record: nothing, if all is well.
        own = slice(1, None) if part == 0 else slice(None)
        whole = bool((size[own] == jump[own]).all()) and (part > 0 or size[0] == len(MAGIC))
        n = int(is_record.sum()) + 1
        yield pa.record_batch({
            "file": pa.array(np.full(n, file)), "part": pa.array(np.full(n, part)),
            "start": pa.array([*starts[is_record].tolist(), None], pa.int64()),
            "leads": pa.array([*[x if x >= 0 else None for x in leads[is_record].tolist()], None], pa.int64()),
            "total": pa.array([None] * (n - 1) + [total], pa.int64()), "whole": pa.array([None] * (n - 1) + [whole], pa.bool_()),
        })


def _reached(links: DataFrame, parts: DataFrame) -> DataFrame:
    """``file, part, entry``: where the chain from the file's start enters each part that it touches."""
    hops = links.where("start is not null").join(parts, ["file", "part"]).select(
        "file", "part", (F.col("base") + F.col("start")).alias("at"), (F.col("base") + F.col("leads")).alias("next"))
    # Only places that another part leads to, or the file's start, can be entries.
    targets = hops.select("file", F.col("next").alias("at")).unionByName(hops.where("at = 0").select("file", "at")).distinct()
    places = hops.join(targets, ["file", "at"]).checkpoint(eager=True)
    reached, jumps = places.where("at = 0").select("file", "at"), places.select("file", "at", "next")
    most = parts.groupBy("file").count().agg(F.max("count")).first()[0] or 1
    for _ in range((most - 1).bit_length()):
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = reached.unionByName(further).distinct().checkpoint(eager=True)
        jumps = jumps.join(jumps.select("file", F.col("at").alias("next"), F.col("next").alias("last")), ["file", "next"])
        jumps = jumps.select("file", "at", F.col("last").alias("next")).checkpoint(eager=True)
    return places.join(reached, ["file", "at"]).select("file", "part", F.col("at").alias("entry"))


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece with the end of the record that it belongs to, its place in the file, and whether the record starts there."""
    current, at, end = None, 0, 0
    for batch in batches:
        rows = batch.select(["file", "part", "base", "next_start", "size", "jump"]).to_pylist()
        owner, place, first = [], [], []
        for (file, part), pieces in groupby(rows, key=lambda r: (r["file"], r["part"])):
            for row in pieces:
                if current != (file, part):
                    current, at, end = (file, part), row["base"], row["next_start"]
                starts = at == end
                if starts:
                    end = at + (row["jump"] or 0)
                # What stands before the first record of a file, or follows a damaged one, belongs to none.
                owner.append(end if end > at >= 0 else None)
                place.append(at)
                first.append(starts)
                at += row["size"]
        yield pa.record_batch({"file": batch["file"], "end": pa.array(owner, pa.int64()), "place": pa.array(place, pa.int64()), "first": pa.array(first, pa.bool_()), "size": batch["size"], "value": batch["value"]})


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``headers, block`` of every record in the WARC files under ``path``, plain or compressed as a whole.

    Records are found from the start of each file on. One that a file's end cuts off is left out, as is all that follows
    a record whose length is wrong or missing. Each task's part of a file has one row of 33 bytes in the table that
    is sent to all tasks.
    """
    checkpoint_dir(spark)
    pieces = _pieces(spark, path)
    links = pieces.select("file", "part", "size", "jump").mapInArrow(
        _links, "file long, part long, start long, leads long, total long, whole boolean").checkpoint(eager=True)
    in_file = Window.partitionBy("file").orderBy("part")
    parts = links.where("start is null").select(
        "file", "part", "whole", (F.sum("total").over(in_file) - F.col("total") - len(MAGIC)).alias("base"),
        (F.sum("total").over(Window.partitionBy("file")) - len(MAGIC)).alias("file_end"))
    parts = parts.checkpoint(eager=True)
    entries = _reached(links, parts.select("file", "part", "base"))
    later = F.min("entry").over(in_file.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    parts = parts.join(entries, ["file", "part"], "left").withColumn("next_start", F.coalesce(later, F.col("file_end")))
    first_record = F.when(F.col("part") == 0, 0).otherwise(F.col("base"))
    parts = parts.withColumn("whole", F.col("whole") & (F.col("next_start") == first_record)).checkpoint(eager=True)

    plain = pieces.join(F.broadcast(parts.where("whole").select("file", "part")), ["file", "part"])
    plain = plain.where(F.col("jump") == F.col("size")).select("value")
    mixed = pieces.join(F.broadcast(parts.where("not whole").select("file", "part", "base", "next_start")), ["file", "part"])
    owned = mixed.mapInArrow(_owned, "file long, end long, place long, first boolean, size long, value string").where("end is not null")
    joined = owned.groupBy("file", "end").agg(
        F.array_sort(F.collect_list(F.struct("place", "value"))).alias("pieces"), F.bool_or("first").alias("starts"), F.sum("size").alias("size"))
    # All of a record has to be there, and it has to end where the next one starts.
    joined = joined.where(F.col("starts") & (F.col("pieces")[0]["place"] + F.col("size") == F.col("end"))).select(
        F.array_join("pieces.value", MAGIC).alias("value"))

    record = F.col("value")
    headers = F.substring_index(record, _GAP, 1)
    block = F.substring(record, F.length(headers) + 5, F.length(record) - F.length(headers) - 8)
    return plain.unionByName(joined).select(headers.alias("headers"), block.alias("block"))


def archived_payloads(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` of records that ``write_warc`` wrote.

    Size and digest of a response are taken from the payload itself, and those of a revisit, which has none,
    from its headers.
    """
    def page(name: str) -> Column:
        return F.regexp_extract(F.coalesce(header_value("headers", name), F.lit("")), "<urn:page:(.*)>", 1).try_cast("long")

    is_response = F.col("record_type") == "response"
    found = records.select(page("WARC-Record-ID").alias("page_id"), "headers", "block", header_value("headers", "WARC-Type").alias("record_type"))
    length = header_value(F.substring_index("block", _GAP, 1), "Content-Length").cast("long")
    digest = F.substring_index(header_value("headers", "WARC-Payload-Digest"), ":", -1)
    payload = http_payload("block")
    return found.select(
        "page_id",
        F.when(is_response, F.octet_length(payload).cast("long")).otherwise(length).alias("payload_bytes"),
        F.when(is_response, payload_digest(payload)).otherwise(digest).alias("payload_digest"),
        "record_type", page("WARC-Refers-To").alias("refers_to"), header_value("headers", "WARC-Target-URI").alias("url"),
    )
