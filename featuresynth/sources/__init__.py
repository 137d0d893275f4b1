"""Readers and writers: typed and zipped CSV, JDBC, SQL files and run-keyed publishing."""
