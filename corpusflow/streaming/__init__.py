"""Structured Streaming versions of ingest, embedding backfill, message decoding
and task state.

Each stream keeps its progress in a checkpoint folder. Micro-batch outputs are
written by ``foreachBatch`` under ``batch=<id>`` folders: a replayed batch
overwrites its own folder, and each batch reads only what earlier batches
wrote, so at-least-once delivery of batches still gives exactly-once results.
"""
