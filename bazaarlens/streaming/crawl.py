"""The price-cursor crawl kept going while responses arrive.

Every keyword has a state of its own: its newest response and the cursor that
follows from it. A newer response gives the keyword's next request, or the reason
why there is none. A response that arrives late or again changes nothing. In a crawl
that is watched, a timer reports a keyword whose request stays without an answer
for too long.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from bazaarlens.operators.ingest import CURSOR_THRESHOLD, cursor_outcome
from bazaarlens.sources.responses import parse_responses

REQUESTS = ("search_key string, fetched_at timestamp_ntz, response_id bigint, min_price decimal(12,2), state string, "
            "next_min_price decimal(12,2)")


class KeywordCrawl(StatefulProcessor):
    """Keeps the newest response of each keyword and emits what follows from it."""

    def __init__(self, stalled_after_ms: int | None):
        self.stalled_after_ms = stalled_after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.newest = handle.getValueState("newest", REQUESTS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        order = lambda row: (row[1], row[2])
        newest = max(rows, key=order)
        if self.newest.exists() and order(self.newest.get()) >= order(newest):
            return
        self.newest.update(tuple(newest))
        if self.stalled_after_ms is not None:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            if newest.state == "open":
                self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.stalled_after_ms)
        yield newest

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        last = self.newest.get()
        yield Row(search_key=last[0], fetched_at=last[1], response_id=last[2], min_price=last[3], state="stalled", next_min_price=last[5])

    def close(self) -> None:
        pass


def cursor_states(saved: DataFrame) -> DataFrame:
    """Per response: ``failed``, ``complete`` or ``open``, and for an open crawl the next minimum price."""
    seen = cursor_outcome(parse_responses(saved))
    total = F.col("reported_total")
    state = F.when(total.isNull(), "failed").when(total < CURSOR_THRESHOLD, "complete").otherwise("open")
    return seen.withColumn("state", state).select("search_key", "fetched_at", "response_id", "min_price", "state",
                                                  F.when(F.col("state") == "open", F.col("next_min_price")).alias("next_min_price"))


def start_cursor_requests(saved: DataFrame, out: str, checkpoint: str, stalled_after_ms: int | None = None):
    """Start the stream that writes requests to ``out`` as Parquet files, each once.

    ``saved`` is a stream whose session keeps state in RocksDB. The stream ends when
    it has read all that has landed. With ``stalled_after_ms`` it goes on until
    it is stopped, and reports requests that got no answer for so long.
    """
    watched = stalled_after_ms is not None
    requests = (cursor_states(saved).groupBy("search_key")
                .transformWithState(KeywordCrawl(stalled_after_ms), REQUESTS, outputMode="Append", timeMode="ProcessingTime" if watched else "None"))
    writer = requests.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(processingTime="1 second") if watched else writer.trigger(availableNow=True)).start()


def current_requests(spark: SparkSession, out: str) -> DataFrame:
    """Each keyword's last word from the requests written to ``out``."""
    newest = Window.partitionBy("search_key").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    return (spark.read.schema(REQUESTS).parquet(out).filter("state != 'stalled'")
            .withColumn("_r", F.row_number().over(newest)).filter("_r = 1")
            .select("search_key", "response_id", "min_price", "state", "next_min_price"))
