"""Structured Streaming over authorisation requests: results that are final as soon as no later row can change them.

A stream's time is the latest ``received_at`` so far, less the longest delay with which a request still counts. Requests
that arrive in order are never made before that time, so what ended before it is final. For each micro-batch the sink

* stores the batch's requests in ``landed``,
* joins them with the requests that were still ``open``, and appends to ``results`` what became final,
* stores as ``open`` only the requests that later results need; all others leave the state.

A request from before the stream's time can still turn up, if files land out of order. Its device is then worked out again
from all its landed requests; ``reopened`` notes that its earlier results no longer count. So neither the order of
arrival nor the cut between batches changes what a reader gets, and only out-of-order devices read old data.

Each table records its batches (see :class:`fraudlens.sources.store.LedgerTable`), so a batch that is repeated after a restart
continues where it was cut short.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import device_activity
from fraudlens.operators.card_history import distinct_auths
from fraudlens.session import checkpoint_dir
from fraudlens.sources import store
from fraudlens.sources.tables import AUTHS_SCHEMA
from fraudlens.streaming.export_stream import run_available

_HOUR = 3_600_000_000


@dataclass(frozen=True)
class Timeline:
    """Results per device that become final as time goes on.

    ``results`` works them out from requests, each with its ``final_at``. Later ones need the requests from ``memory_hours``
    before the stream's time on, and all those since the start (``start_column``) of a result that is not final.
    """

    results: Callable[[DataFrame], DataFrame]
    delay_hours: int
    memory_hours: int
    start_column: str


def _since(rows: DataFrame, pending: DataFrame, timeline: Timeline, now: int) -> DataFrame:
    """The requests that results after ``now`` need."""
    starts = pending.groupBy("device_id").agg(F.min(F.unix_micros(timeline.start_column)).alias("start"))
    needed = F.least(F.coalesce("start", F.lit(now)), F.lit(now - timeline.memory_hours * _HOUR))
    return rows.join(starts, "device_id", "left").where(F.unix_micros("requested_at") >= needed).select(rows.columns)


class AuthStream:
    """One stream's tables under ``root`` and the step that each micro-batch takes."""

    def __init__(self, spark: SparkSession, root: str, timeline: Timeline):
        self.spark, self.root, self.timeline = spark, root, timeline
        self.landed, self.results, self.reopened, self.open = (
            store.LedgerTable(spark, store.join_path(root, name)) for name in ("landed", "results", "reopened", "open"))

    def _now(self, before: str | None = None) -> int:
        """The stream's time after all batches, or after those before one; 0 as long as nothing has arrived."""
        ledger = self.landed.ledger()
        if ledger is not None and before is not None:
            ledger = ledger.where(F.col("batch") < before)
        latest = None if ledger is None else ledger.agg(F.max("last_id")).first()[0]
        return 0 if latest is None else latest - self.timeline.delay_hours * _HOUR

    def _add(self, table: store.LedgerTable, key: str, rows: DataFrame, id_column: str | None = None) -> None:
        if not table.has_batch(key):
            table.append(rows, self.spark.createDataFrame([(key,)], "source string"), batch=key, id_column=id_column)

    def sink(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch; what an earlier attempt has stored of it stays."""
        key = f"{batch_id:012d}"
        earlier = self.open.batches()
        if key in earlier:
            return
        arrived = distinct_auths(device_activity.punctual(batch, self.timeline.delay_hours))
        self._add(self.landed, key, arrived.withColumn("received", F.unix_micros("received_at")), "received")
        rows = self.landed.batch(key).select(batch.columns)
        before, now = self._now(key), self._now()

        out_of_order = rows.where(F.unix_micros("requested_at") < before).select("device_id").distinct()
        self._add(self.reopened, key, out_of_order.withColumn("since", F.lit(key)))
        again = self.reopened.batch(key).select("device_id", F.lit(True).alias("is_again"))
        if earlier:
            rows = rows.unionByName(self.open.batch(max(earlier)))
        if not again.isEmpty():
            whole = self.landed.data().join(again, "device_id", "left_semi").select(batch.columns)
            rows = rows.join(again, "device_id", "left_anti").unionByName(whole)
        rows = distinct_auths(rows).checkpoint(eager=True)

        found = self.timeline.results(rows).join(again, "device_id", "left").checkpoint(eager=True)
        final_at = F.unix_micros("final_at")
        becomes_final = (final_at <= now) & (F.col("is_again").isNotNull() | (final_at > before))
        self._add(self.results, key, found.where(becomes_final).drop("is_again", "final_at").withColumn("since", F.lit(key)))
        self._add(self.open, key, _since(rows, found.where(final_at > now), self.timeline, now))

    def read(self) -> DataFrame:
        """All results so far: the final ones, and those that the open requests make now."""
        nothing = self.timeline.results(self.spark.createDataFrame([], AUTHS_SCHEMA)).drop("final_at")
        batches = self.open.batches()
        if not batches:
            return nothing
        final, reopened = self.results.data(), self.reopened.data()
        if reopened is not None:
            last = reopened.groupBy("device_id").agg(F.max("since").alias("valid_since"))
            final = final.join(last, "device_id", "left").where("valid_since is null or since >= valid_since")
        pending = self.timeline.results(self.open.batch(max(batches)))
        pending = pending.where(F.unix_micros("final_at") > self._now())
        return final.select(nothing.columns).unionByName(pending.select(nothing.columns))


def _run(spark: SparkSession, landing_dir: str, root: str, file_glob: str, files_per_batch: int | None, timeline: Timeline) -> DataFrame:
    checkpoint_dir(spark)
    reader = spark.readStream.schema(AUTHS_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = AuthStream(spark, root, timeline)
    run_available(reader.parquet(landing_dir), store.join_path(root, "checkpoint"), sink=stream.sink)
    return stream.read()


def channel_velocity_alerts(spark: SparkSession, landing_dir: str, root: str, file_glob: str = "*.parquet", files_per_batch: int | None = None,
                            delay_hours: int = 6, hours: int = 24, least: int = 5, factor: int = 5) -> DataFrame:
    """Alerts for hours in which a device's requests in a channel jump above ``factor`` times its average over ``hours`` before.

    Requests that arrived more than ``delay_hours`` after they were made, or before, are left out.
    """
    timeline = Timeline(lambda rows: device_activity.velocity_alerts(rows, hours, least, factor), delay_hours, hours + 1, "hour_start")
    return _run(spark, landing_dir, root, file_glob, files_per_batch, timeline)


def device_sessions(spark: SparkSession, landing_dir: str, root: str, file_glob: str = "*.parquet", files_per_batch: int | None = None,
                    delay_hours: int = 72, pause_minutes: int = 30) -> DataFrame:
    """Each device's sessions: requests without a pause of more than ``pause_minutes`` between them.

    Requests that arrived more than ``delay_hours`` after they were made, or before, are left out.
    """
    timeline = Timeline(lambda rows: device_activity.sessions(rows, pause_minutes), delay_hours, 0, "session_start")
    return _run(spark, landing_dir, root, file_glob, files_per_batch, timeline)
