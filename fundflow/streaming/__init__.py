"""Structured Streaming versions of the continuous reports.

Every job reads a source table as a file stream, keeps its running state in
Spark's state store under a checkpoint folder, and writes to a sink table in an
exactly-once way, so it can be stopped and restarted at any point without a row
counted twice or lost.
"""
