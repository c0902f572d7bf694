"""Readers and writers: declared feed schemas, file formats, JDBC, sinks."""
