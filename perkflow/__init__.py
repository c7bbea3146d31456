"""perkflow: employee activity and benefits pipelines as Spark jobs.

The package turns HR and sport workbooks into dimension tables, validates and
deduplicates activity feeds, streams activity change events into lake tables,
computes each employee's commute bonus, commute anomaly flag and extra leave
days, and turns live activity changes into congratulation messages.

Every operator is a DataFrame -> DataFrame function; jobs in :mod:`perkflow.jobs`
bind them to a folder of Parquet tables.
"""

__all__ = ["jobs"]
