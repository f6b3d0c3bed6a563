"""Publishing the star through JDBC and saving SQL results over it.

The database is an embedded in-memory Derby database inside the test's own
JVM: no server is started and no port is opened.
"""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from jobmart.operators import star
from jobmart.plans import publish
from jobmart.plans.inputs import trusted
from jobmart.schemas import STAR_TABLES


def _url() -> str:
    return f"jdbc:derby:memory:test{uuid.uuid4().hex[:10]};create=true"


def _execute(spark, url: str, statement: str) -> None:
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.createStatement().execute(statement)
    finally:
        conn.close()


def _column_type(spark, url: str, table: str, column: str) -> str:
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        cols = conn.getMetaData().getColumns(None, None, table.upper(), column)
        assert cols.next()
        return f"{cols.getString('TYPE_NAME')}({cols.getInt('COLUMN_SIZE')})"
    finally:
        conn.close()


def test_publish_counts_text_and_kept_definitions(spark, small):
    url = _url()
    # A table the database already defines, with its own column type and key.
    _execute(spark, url, 'CREATE TABLE dim_job_type ("job_type_id" VARCHAR(50) PRIMARY KEY, "job_type" VARCHAR(200))')
    tables = star.build_star(trusted(spark, small))
    expected = {name: df.count() for name, df in tables.items()}

    publish.publish_star(spark, small, url=url)
    counts = publish.publish_star(spark, small, url=url)

    assert {r.table_name: r.row_count for r in counts.collect()} == expected
    assert set(expected) == set(STAR_TABLES)
    assert _column_type(spark, url, "dim_job_type", "job_type") == "VARCHAR(200)"
    stored = (spark.read.format("jdbc").option("url", url).option("dbtable", "dim_company").load()
              .select("company_id", "company_name"))
    built = tables["dim_company"].select("company_id", "company_name")
    assert stored.exceptAll(built).count() == 0 and built.exceptAll(stored).count() == 0
    assert stored.filter(F.col("company_name").rlike("[àáảãạăâđêôơư]")).count() > 0


def test_saved_sql_result_is_whole(spark, small):
    result = publish.query_star_sql(spark, small)
    fact = star.build_star(trusted(spark, small))["fact_job_postings"]
    assert result.agg(F.sum("postings")).first()[0] == fact.count()
