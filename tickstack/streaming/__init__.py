"""Structured Streaming jobs: topic ingestion, routing, subscribers and running results.

Every query keeps its progress in a checkpoint folder, so a restart reads only input
not yet committed. Appending sinks write each micro-batch under its batch id (a
replayed batch overwrites what it wrote before); stateful queries keep their state in
the state store and upsert the rows a batch changed, which a replay repeats to the
same result. Either way ``foreachBatch`` sinks end up exactly-once.
"""
