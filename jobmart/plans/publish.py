"""Publishing the star: to a relational database through JDBC, and ad-hoc SQL over it.

The connection address and login are parameters (or the session settings
``spark.jobmart.jdbc.url``, ``.user``, ``.password``), never written into the
code.  Tables are replaced with ``truncate``, so a table the database
already defines keeps its definition (types, constraints, grants) and only
its rows change.  The fact is emptied first, then the dimensions are loaded and
the fact last, so a fact row always finds the members it points to.  Databases
that refuse to truncate a table which foreign keys refer to need the writer
option ``cascadeTruncate`` among the connection properties.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.audit import assert_clean, audit_star
from jobmart.plans.warehouse import stored_star
from jobmart.schemas import DIMENSIONS, FACT_TABLE, STAR_TABLES
from jobmart.session import fresh_dir

URL_CONF = "spark.jobmart.jdbc.url"
USER_CONF = "spark.jobmart.jdbc.user"
PASSWORD_CONF = "spark.jobmart.jdbc.password"
# Rows per JDBC insert batch, and connections that write a table at most.
BATCH_ROWS = "10000"
WRITERS = 8


def connection(spark: SparkSession, url: str | None = None, user: str | None = None,
               password: str | None = None) -> tuple[str, dict[str, str]]:
    """The JDBC address and login: the arguments, else the session settings."""
    url = url or spark.conf.get(URL_CONF, None)
    if not url:
        raise ValueError(f"give a JDBC url or set {URL_CONF}")
    props = {}
    user = user or spark.conf.get(USER_CONF, None)
    password = password or spark.conf.get(PASSWORD_CONF, None)
    if user:
        props["user"] = user
    if password:
        props["password"] = password
    return url, props


def publish_tables(tables: dict[str, DataFrame], url: str, props: dict[str, str], writers: int = WRITERS) -> None:
    """Replace each star table's rows in the database: dimensions first, then the fact.

    Each table is written by at most ``writers`` tasks, so the database sees a
    bounded number of connections however many partitions a table has.
    """
    no_facts = tables[FACT_TABLE].limit(0)
    for name, df in [(FACT_TABLE, no_facts), *((n, tables[n]) for n in DIMENSIONS), (FACT_TABLE, tables[FACT_TABLE])]:
        (df.coalesce(writers).write.format("jdbc").mode("overwrite")
         .option("url", url).option("dbtable", name)
         .option("truncate", "true").option("batchsize", BATCH_ROWS)
         .options(**props).save())


def database_counts(spark: SparkSession, url: str, props: dict[str, str]) -> DataFrame:
    """Rows of every star table as the database reports them."""
    counts = [
        spark.read.format("jdbc").option("url", url).options(**props)
        .option("query", f"SELECT COUNT(*) AS row_count FROM {name}").load()
        .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint").alias("row_count"))
        for name in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_star(spark: SparkSession, base: str, url: str | None = None, user: str | None = None,
                 password: str | None = None) -> DataFrame:
    """Build and store the star, audit it, load it into the database and report its row counts.

    Nothing is written to the database when the audit finds a violation.
    """
    address, props = connection(spark, url, user, password)
    stored = stored_star(spark, base)
    assert_clean(audit_star(stored))
    publish_tables(stored, address, props)
    return database_counts(spark, address, props)


def publish_star_jdbc(spark: SparkSession, base: str) -> DataFrame:
    """Publish the star to the database named by the session's JDBC settings."""
    return publish_star(spark, base)


def register_star(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Make the star tables visible to SQL under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, statement: str, save_as: str | None = None) -> DataFrame:
    """Run a SQL statement over the registered star.

    With ``save_as`` the whole result is written as a Parquet layer (a
    create-table-as-select, never capped) and read back; without it the
    result stays lazy, for the caller to show or limit.
    """
    result = spark.sql(statement)
    if save_as is None:
        return result
    result.write.mode("errorifexists").parquet(save_as)
    return spark.read.parquet(save_as)


# Postings and distinct hiring companies per city of the working location.
CITY_POSTINGS_SQL = """
SELECT l.job_city,
       COUNT(*) AS postings,
       COUNT(DISTINCT f.company_id) AS companies
FROM fact_job_postings f
LEFT JOIN dim_working_location l ON f.working_location_id = l.working_location_id
GROUP BY l.job_city
"""


def query_star_sql(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the star, then save the postings per city as a table with SQL."""
    register_star(spark, stored_star(spark, base))
    return run_sql(spark, CITY_POSTINGS_SQL, save_as=fresh_dir(spark, "city_postings"))
