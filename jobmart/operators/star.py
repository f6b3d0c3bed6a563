"""Star schema: five dimensions and the job-posting fact.

A member's key is a hash of its attribute tuple, so the fact's foreign keys are
computed by projection from the trusted row itself, with no join.  The join
lookups below serve dimensions whose keys were stored by an earlier load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.keys import surrogate_key
from jobmart.functions.values import first_int, parse_any_date
from jobmart.schemas import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, UNKNOWN, Dimension


def fill_unknown(df: DataFrame, cols: list[str], value: str = UNKNOWN) -> DataFrame:
    """Replace NULL by ``value`` in the required attribute columns."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols}) if cols else df


def dimension_members(trusted: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct attribute tuples (NULL equal to NULL) with their key, before any fill."""
    return (trusted.select(*dim.attributes).distinct()
            .select(surrogate_key(*dim.attributes).alias(dim.key), *dim.attributes))


def build_dimension(trusted: DataFrame, dim: Dimension) -> DataFrame:
    """A dimension table: members, key, then 'Unknown' in the required attributes."""
    return fill_unknown(dimension_members(trusted, dim), dim.required)


def dim_company(trusted: DataFrame) -> DataFrame:
    return build_dimension(trusted, DIMENSIONS["dim_company"])


def dim_industry(trusted: DataFrame) -> DataFrame:
    return build_dimension(trusted, DIMENSIONS["dim_industry"])


def dim_job_type(trusted: DataFrame) -> DataFrame:
    return build_dimension(trusted, DIMENSIONS["dim_job_type"])


def dim_working_location(trusted: DataFrame) -> DataFrame:
    return build_dimension(trusted, DIMENSIONS["dim_working_location"])


def dim_working_time(trusted: DataFrame) -> DataFrame:
    return build_dimension(trusted, DIMENSIONS["dim_working_time"])


def foreign_key(dim: Dimension) -> Column:
    """The key of the member holding this row's attribute values."""
    return surrogate_key(*dim.attributes).alias(dim.key)


def build_fact(trusted: DataFrame) -> DataFrame:
    """One fact row per trusted row with typed measures and hashed foreign keys."""
    return trusted.select(
        "job_id", "url_job", "job_title",
        *[foreign_key(DIMENSIONS[name]) for name in
          ["dim_company", "dim_industry", "dim_working_location", "dim_working_time", "dim_job_type"]],
        "salary",
        first_int("number_candidate").alias("number_candidate"),
        first_int("year_of_experience").alias("year_of_experience"),
        parse_any_date("due_date").alias("due_date"),
    ).select(*FACT_COLUMNS)


def build_star(trusted: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions and the fact, keyed by table name."""
    tables = {name: build_dimension(trusted, dim) for name, dim in DIMENSIONS.items()}
    tables[FACT_TABLE] = build_fact(trusted)
    return tables


def lookup_key(df: DataFrame, dim: DataFrame, key: str, on: list[str], null_safe: bool = True,
               keep: list[str] | None = None) -> DataFrame:
    """Left join to a dimension on ``on`` and attach its ``key`` (plus ``keep`` columns).

    ``null_safe`` matches NULL to NULL; without it NULL never matches.  Joining
    on part of a dimension's grain fans out, one row per matching member.
    The planner picks the strategy from the dimension's size.
    """
    extra = keep or []
    right = dim.select(*[F.col(c).alias(f"_d_{c}") for c in on], F.col(key).alias(key),
                       *[F.col(c).alias(f"_d_{c}") for c in extra if c not in on])
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(f"_d_{c}")) if null_safe else (F.col(c) == F.col(f"_d_{c}"))
        cond = term if cond is None else cond & term
    joined = df.join(right, cond, "left")
    renamed = joined.withColumns({f"{c}_member": F.col(f"_d_{c}") for c in extra if c not in on})
    return renamed.drop(*[f"_d_{c}" for c in on] + [f"_d_{c}" for c in extra if c not in on])


def upsert_members(published: DataFrame, candidates: DataFrame, attributes: list[str], key: str,
                   loaded_at: Column, run_token: str) -> DataFrame:
    """Published members unchanged, plus each distinct new tuple with a fresh key.

    A new key is 32 lowercase hex characters: the hash of the run's token and
    the tuple, so a recomputed task gives the same key within a run while
    another run gives another.  New keys must be stored before any fact uses
    them.  A tuple equal to a published one, NULL equal to NULL, is not added
    again, so a second run adds nothing.
    """
    distinct = candidates.select(*attributes).distinct()
    cond = None
    for c in attributes:
        term = F.col(f"n.{c}").eqNullSafe(F.col(f"p.{c}"))
        cond = term if cond is None else cond & term
    new = (distinct.alias("n").join(published.select(*attributes).alias("p"), cond, "left_anti")
           .select(F.md5(F.concat_ws("|", F.lit(run_token), surrogate_key(*attributes))).alias(key),
                   *attributes, loaded_at.alias("loaded_at")))
    return published.select(key, *attributes, "loaded_at").unionByName(new)
