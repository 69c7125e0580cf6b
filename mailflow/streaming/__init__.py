"""Structured Streaming versions of the reports that must stay current as logs arrive.

Every stream keeps its progress in a checkpoint folder and its results in stored
tables, and every write is idempotent (whole partitions replaced by values that depend
only on the input seen so far), so a query stopped at any point resumes from its
checkpoint without double counting.
"""
