"""Dataflow plans: named datasets flowing from sources through steps to sinks."""
