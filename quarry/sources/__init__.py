"""Readers and writers: caret-delimited lines, CSV, corpus files, URLs, text sinks."""
