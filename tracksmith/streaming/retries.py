"""When each failed lookup is due again, followed over a stream of responses.

The stream's clock is the latest time of any response. Every name has its
responses in the state store and a timer for the failure that no newer response
has followed, so it falls due as the clock moves on, without a new response for
it, and pending waits survive a restart.

Responses may arrive in any order, so none is ever late: once its time has moved the
clock, a response carries it as a plain number, which the stream can't find too old.
A response that arrives late changes the numbers and waits of those after it. For
that, all response times of a name are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tracksmith.functions.json_paths import first_search_hit
from tracksmith.streaming.updates import current_rows, keep_updates

DAY = 86_400_000_000  # microseconds
LONGEST_WAIT = 16  # days
FAILURES = "artistname string, failed_at timestamp, attempt int, due_at timestamp, status string"
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def failures(responses: dict[int, bool], now: int) -> Iterator[tuple[int, int, int, str]]:
    """Time, attempt, due time and status of each failure among a name's responses (time to whether usable)."""
    times = sorted(responses)
    attempt = 0
    for at, following in zip(times, [*times[1:], None], strict=True):
        if responses[at]:
            attempt = 0
            continue
        attempt += 1
        due = at + min(2 ** min(attempt - 1, 5), LONGEST_WAIT) * DAY
        if following is not None and following <= due:
            yield at, attempt, due, "superseded"
        else:
            yield at, attempt, due, "due" if following is not None or due <= now else "waiting"


class Waits(StatefulProcessor):
    """Keeps the responses of each name and reports its failures whenever they change.

    Each call to the state is a round trip between Python and the JVM, so a name that never failed costs
    only those that keep its responses.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.responses = handle.getMapState("responses", "at long", "usable boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = self._known()
        changed, answered = False, set()
        for row in rows:
            if row.at is not None and (row.at not in known or row.usable > known[row.at]):
                if row.at in known:
                    answered.add(row.at)
                known[row.at] = row.usable
                self.responses.updateValue((row.at,), (row.usable,))
                changed = True
        for at in answered:  # takes back a failure that was reported at this time
            yield Row(artistname=key[0], failed_at=at, attempt=None, due_at=None, status=None)
        if changed and (answered or not all(known.values())):
            yield from self._report(key[0], known, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._report(key[0], self._known(), timerValues.getCurrentWatermarkInMs())

    def _known(self) -> dict[int, bool]:
        return {at: usable for (at,), (usable,) in self.responses.iterator()}

    def _report(self, name: str, known: dict[int, bool], now: int) -> Iterator[Row]:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        for at, attempt, due, status in failures(known, 1000 * now + 999):
            if status == "waiting":
                self.handle.registerTimer(due // 1000)  # timers and the clock count milliseconds
            yield Row(artistname=name, failed_at=at, attempt=attempt, due_at=due, status=status)

    def close(self) -> None:
        pass


def retry_stream(responses: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Follow ``responses`` (artistname, body, fetched_at) up to the last one that is there, and keep updates of all failures."""
    usable = first_search_hit(F.col("body"))["hits"].isNotNull()
    timed = responses.withColumn("clock", F.col("fetched_at").cast("timestamp")).withWatermark("clock", "0 seconds")
    rows = timed.select("artistname", F.unix_micros("clock").alias("at"), usable.alias("usable"))
    schema = "artistname string, failed_at long, attempt int, due_at long, status string"
    found = rows.groupBy("artistname").transformWithState(Waits(), schema, "Update", "EventTime")
    updates = found.withColumns({c: F.timestamp_micros(c) for c in ("failed_at", "due_at")})
    spark, (setting, store) = responses.sparkSession, STATE_STORE
    usual = spark.conf.get(setting)
    spark.conf.set(setting, store)  # the only store that keeps timers
    try:
        writer = updates.writeStream.outputMode("update").foreachBatch(keep_updates(out_root))
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(setting, usual)


def current_failures(spark: SparkSession, out_root: str) -> DataFrame:
    """Every failed lookup with its attempt, the time when it is due again, and ``superseded``, ``due`` or ``waiting``."""
    return current_rows(spark, out_root, ["artistname", "failed_at"], FAILURES).where(F.col("status").isNotNull())
