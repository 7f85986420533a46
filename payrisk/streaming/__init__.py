"""Structured Streaming jobs over table folders that receive new files.

Each job reads one table as a file stream (``pathGlobFilter`` selects the
table's files), keeps its progress in a checkpoint folder, and resumes from
it after a stop.  Sinks written from ``foreachBatch`` replace their output
per batch id, so a batch replayed after a failure never writes twice.
"""
