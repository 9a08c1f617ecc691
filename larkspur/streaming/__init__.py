"""Structured Streaming versions of the running and windowed reports.

Sources are message topics (Kafka when its connector is on the classpath)
or folders of Parquet record files.  Every job deduplicates redeliveries
inside an event-time watermark (bounded state), keeps its positions and
state in one checkpoint, and writes through an idempotent sink, so a stop
and restart neither loses nor repeats records.
"""
