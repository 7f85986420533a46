"""Readers and writers: table folders, feeds, documents, JDBC and sinks."""
