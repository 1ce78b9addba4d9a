"""Structured Streaming jobs: landing topics and feeds, keeping indexes current.

All sinks are ``foreachBatch`` handlers or the exactly-once file sink, always
with a checkpoint location, so a restarted query resumes after its last
committed micro-batch and a replayed batch writes nothing twice.
"""
