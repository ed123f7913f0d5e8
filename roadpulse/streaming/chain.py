"""The three stages chained through topics, supervised, bounded, restarted and replayed.

A chain lives under one folder::

    <base>/enriched      enriched topic (published JSON records)
    <base>/alerts        alert topic
    <base>/changelog     the counter's per-batch changelog
    <base>/checkpoints/  one checkpoint per stage

On Kafka, the two topics between the stages are Kafka topics instead of folders.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse.sources.tables import Dimensions
from roadpulse.streaming.stages import StageIO, Trigger, start_counter, start_detection, start_enrichment


@dataclass(frozen=True)
class ChainLayout:
    """Where one chain reads and writes; ``messages`` is the readings topic folder (or landed file).

    With ``kafka_servers``, ``messages`` is a Kafka topic, and the enriched and
    alert topics are named after it.
    """

    base: str
    messages: str
    kafka_servers: str | None = None

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    @property
    def enriched(self) -> str:
        return f"{self.messages}-enriched" if self.kafka_servers else self.path("enriched")

    @property
    def alerts(self) -> str:
        return f"{self.messages}-alerts" if self.kafka_servers else self.path("alerts")

    def changelog(self, run: str = "changelog") -> str:
        return self.path(run)

    def checkpoint(self, stage: str) -> str:
        return self.path(f"checkpoints/{stage}")

    def enrichment_io(self, starting: str = "earliest") -> StageIO:
        return StageIO(self.messages, self.enriched, self.checkpoint("enrichment"), starting=starting, kafka_servers=self.kafka_servers)

    def detection_io(self, starting: str = "earliest") -> StageIO:
        return StageIO(self.enriched, self.alerts, self.checkpoint("detection"), starting=starting, kafka_servers=self.kafka_servers)

    def counter_io(self, run: str = "changelog", starting: str = "earliest") -> StageIO:
        return StageIO(self.alerts, self.changelog(run), self.checkpoint(run), starting=starting, kafka_servers=self.kafka_servers)


Starters = dict[str, Callable[[], StreamingQuery]]


def chain_stages(spark: SparkSession, layout: ChainLayout, dims: Dimensions,
                 stage_trigger: Trigger = Trigger(), counter_trigger: Trigger = Trigger(processing_time="1 second"),
                 starting: str = "latest") -> Starters:
    """How to start enrichment, detection and counting, each reading the previous one's output.

    The stateless stages start at ``starting``; the counter always replays the
    alert topic from its earliest record.
    """
    return {"enrichment": lambda: start_enrichment(spark, layout.enrichment_io(starting), dims, stage_trigger),
            "detection": lambda: start_detection(spark, layout.detection_io(starting), stage_trigger),
            "counter": lambda: start_counter(spark, layout.counter_io(), counter_trigger)}


def start_chain(spark: SparkSession, layout: ChainLayout, dims: Dimensions, **options) -> list[StreamingQuery]:
    """Start the three stages of :func:`chain_stages` and return the running queries without blocking.

    The caller waits on them or stops them; :func:`supervise` does both.
    """
    return [start() for start in chain_stages(spark, layout, dims, **options).values()]


class StageFailure(RuntimeError):
    """A stage of a chain failed, and the others were stopped; ``errors`` holds the error of each stage that failed."""

    def __init__(self, errors: dict[str, str]):
        super().__init__("; ".join(f"{stage}: {error}" for stage, error in errors.items()))
        self.errors = errors


def supervise(stages: Starters, to_end: bool = False, pause_s: float = 0.2) -> None:
    """Start the stages and keep them running together: when one ends, the others are stopped.

    Raises :class:`StageFailure` if a stage fails, or can't start. Each stage's
    checkpoint holds what it has finished, so calling this again goes on from
    there. With ``to_end``, the stages are stopped once each in turn has
    processed all that the one before it published.
    """
    running: dict[str, StreamingQuery] = {}
    errors: dict[str, str] = {}
    with ThreadPoolExecutor(1) as waiting:
        try:
            for stage, start in stages.items():
                try:
                    running[stage] = start()
                except Exception as error:
                    errors[stage] = str(error)
                    break
            drained = waiting.submit(lambda: [query.processAllAvailable() for query in running.values()]) if to_end else None
            while not errors and all(query.isActive for query in running.values()) and not (drained and drained.done()):
                time.sleep(pause_s)
        finally:
            for query in running.values():
                query.stop()
    errors |= {stage: str(query.exception()) for stage, query in running.items() if query.exception() is not None}
    if errors:
        raise StageFailure(errors)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def run_bounded(spark: SparkSession, layout: ChainLayout, dims: Dimensions, max_files_per_trigger: int | None = None,
                stages: tuple[str, ...] = ("enrichment", "detection", "counter")) -> None:
    """Run the chain over the input available now, one stage after the other.

    Without a file limit each stage reads its whole input in one micro-batch,
    so the counter's changelog equals the batch summary exactly.
    """
    trigger = Trigger(available_now=True, max_files_per_trigger=max_files_per_trigger)
    starters = {"enrichment": lambda: start_enrichment(spark, layout.enrichment_io(), dims, trigger),
                "detection": lambda: start_detection(spark, layout.detection_io(), trigger),
                "counter": lambda: start_counter(spark, layout.counter_io(), trigger)}
    for stage in stages:
        run_to_end(starters[stage]())


def _input_rows(progress) -> int:
    rows = getattr(progress, "numInputRows", None)
    return int(rows if rows is not None else progress["numInputRows"])


def drain(queries: list[StreamingQuery]) -> None:
    """Wait until each running query, in chain order, has processed all its available input; then stop all.

    Upstream stages are drained first, so each stage sees everything the
    previous one published before it is stopped.
    """
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def stop_after(query: StreamingQuery, batches: int, timeout_s: float = 300.0) -> int:
    """Stop a running query once it has processed ``batches`` non-empty micro-batches.

    Returns the number of non-empty batches seen. The query may be stopped in
    the middle of its next batch; its checkpoint makes that safe.
    """
    deadline = time.monotonic() + timeout_s
    seen = 0
    while query.isActive and time.monotonic() < deadline:
        seen = sum(1 for p in query.recentProgress if _input_rows(p) > 0)
        if seen >= batches:
            break
        time.sleep(0.2)
    query.stop()
    return seen
