"""Structured Streaming jobs over score uploads and loaded sittings.

Every job keeps its progress and operator state in a checkpoint folder, so a
stopped job restarted on the same folder resumes where it left off.  Its
output folder receives, per micro-batch, the rows that batch changed,
tagged with the batch id; a batch re-run after a failure writes the same
rows again under the same id, and readers collapse them, so no input is
counted twice.
"""
