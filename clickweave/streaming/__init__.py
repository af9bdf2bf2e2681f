"""Structured Streaming forms of the operators: stream readers, stateful processors, sinks."""
