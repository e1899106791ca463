"""Continuous versions of the jobs, built on Structured Streaming.

Every query keeps a checkpoint, so a stopped query resumes where it left off. Sinks
that write several folders use ``foreachBatch`` and write each micro-batch into a
folder named by its batch id, replacing it; a batch that is redone after a failure
therefore replaces its own partial output instead of duplicating it.
"""
