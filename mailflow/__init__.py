"""mailflow: Spark jobs that report on the logs of an automated e-mail handling process.

A classifier tags each mail with a topic and subtopic, the mail is validated for an
automation, a ticket is raised, and an orchestrator and robots run it.  Every step
leaves a log.  The jobs in this package clean and deduplicate those logs, reconcile
them across systems, build pivots and KPI funnels per topic and customer segment,
draw reproducible weighted samples for human review, measure handling times and
assemble a one-row-per-mail overview, for any number of weeks in one Spark job.

Layout:
    functions/  Column -> Column expressions (ids, text folding, calendar, JSON, seeds).
    operators/  DataFrame -> DataFrame building blocks (dedup, rollups, pivots, allocation).
    sources/    Readers for the logs (Parquet tables, CSV exports) and report writers.
    plans/      The weekly reports, each a lazy DataFrame built from the logs.
    streaming/  Structured Streaming versions of the reports that must stay current.
    jobs.py     One function per report taking (spark, root) for the folder of tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
