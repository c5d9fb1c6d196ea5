"""Structured Streaming over the landing folder of response pages.

Pages are read as a file stream; progress and operator state live in the
query's checkpoint, so a stopped query resumes where it left off.  Sinks are
written per micro-batch id and skip a batch already written, so a batch replayed
after a failure changes nothing.
"""
