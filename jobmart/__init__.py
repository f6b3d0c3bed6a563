"""jobmart: a PySpark job-posting warehouse.

It lands a third-party posting feed and a crawled job site, cleans both into
layered Parquet datasets, merges them into a trusted layer and builds a star
schema (five dimensions and a fact) with stable keys.  Around that core sit the
crawl jobs (listing links, download retry rules, HTML extraction), audits,
analytics over the star, approximate summaries, entity resolution, models and
Structured Streaming versions of the archive and log jobs.

Every operator is a DataFrame -> DataFrame function; actions happen only in
sinks, audits and the query plans under ``jobmart.plans``.
"""

__version__ = "0.1.0"
