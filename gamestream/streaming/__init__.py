"""Structured Streaming jobs: routing, ingest, scoring, game tracking and windowed counts.

Every query takes its sink and checkpoint folders as arguments.  File sinks
commit through their metadata log and ``foreachBatch`` writers replace the
batch's own partition, so a restart from the checkpoint neither repeats nor
loses rows.
"""
