"""Tables maintained incrementally with Structured Streaming.

Rows can arrive months late and must not be dropped, which rules out watermarks; without them,
Spark's state store would grow unbounded. State is therefore stored in Parquet tables, and each
micro-batch is merged under its batch ID, so replays after a restart are idempotent. Tables
partitioned by client write only changed rows; those partitioned by month rewrite affected months.

Each stream is returned as a ``DataStreamWriter``. Start it with any trigger, or pass it to
``runner.run_available_now`` to process the available data and stop.
"""
