"""Structured Streaming jobs.

Every job takes its input as a streaming DataFrame (Kafka in production, a
folder of files here), keeps its state in the checkpoint, and writes output
through ``foreachBatch`` into one folder per ``batch_id``: a replayed batch
overwrites its own folder, so a restart neither loses nor double counts.
"""
