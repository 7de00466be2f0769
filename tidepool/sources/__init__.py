"""Inputs and outputs: typed tables, raw text lines, file tables, queues, key-value, search and JDBC sinks."""
