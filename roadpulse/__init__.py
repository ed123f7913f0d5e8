"""roadpulse: Spark-native vehicle telemetry analytics.

Readings arrive as JSON messages on a topic. roadpulse decodes them, enriches
them with the fleet's driver, model and colour, flags overspeed, wrong-gear
and high-rpm readings, summarises the alerts per event-time minute, and turns
the summary changelog into dashboard figures. Every transform is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch backfills
and Structured Streaming stages.

Layout:

* ``functions``  column expressions: payload codec, time parsing, alert rules,
  display formatting.
* ``sources``    reading and writing tables, topics and the changelog.
* ``operators``  DataFrame transforms: enrichment, detection, window summaries,
  changelog compaction, data-quality checks.
* ``plans``      whole jobs over a table root, ``job(spark, root) -> DataFrame``.
* ``streaming``  the three streaming stages and their chain.
"""

__version__ = "0.1.0"
