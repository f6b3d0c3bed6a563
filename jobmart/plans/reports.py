"""Reports over the trusted layer and the star: cities, companies, salaries, titles, quality.

City and company comparisons use a normalized key (NFC, white-space runs to
one space, trimmed, lower case); spellings are not merged beyond that.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.sections import parse_sections, section_content
from jobmart.functions.text import collapse_ascii_ws, is_blank, norm_key, nfc
from jobmart.functions.values import first_int, parse_any_date, salary_fields
from jobmart.operators.stats import exact_median, share_of_total, top_k_per_group
from jobmart.plans.inputs import feed_foundation, table, trusted, web_foundation
from jobmart.schemas import SECTION_COLUMNS, SECTION_LABELS

# Splits a title into words: every character that is not a letter, mark or digit.
WORD_SPLIT = "[^\\p{L}\\p{M}\\p{N}]+"


def title_words(col: str) -> F.Column:
    """Words of a title: NFC, lower case, split at non-letter/mark/digit characters, empties dropped."""
    pieces = F.split(F.lower(nfc(col)), WORD_SPLIT)
    return F.filter(pieces, lambda w: w != "")


def with_city(df: DataFrame) -> DataFrame:
    return df.withColumn("city", norm_key("job_city"))


def postings_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Postings and distinct hiring companies per city key, split by source."""
    rows = with_city(trusted(spark, base, with_ids=False))
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("postings"),
        F.countDistinct(norm_key("company_name")).alias("companies"),
        F.count_if(F.col("source_batch").isNotNull()).alias("feed_postings"),
        F.count_if(F.col("source_batch").isNull()).alias("web_postings"),
    )


def city_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Raw job_city values behind each normalized city key."""
    rows = trusted(spark, base, with_ids=False).filter(F.col("job_city").isNotNull())
    return (rows.groupBy(F.col("job_city").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(norm_key("raw_value").alias("city"), "raw_value", "rows"))


def top_companies_by_city(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` companies with the most postings per city; ties by name."""
    rows = with_city(trusted(spark, base, with_ids=False)).filter(
        F.col("job_city").isNotNull() & F.col("company_name").isNotNull())
    counts = rows.groupBy("city", "company_name").agg(F.count(F.lit(1)).alias("postings"))
    ranked = top_k_per_group(counts, ["city"], [F.col("postings").desc(), F.col("company_name").asc()], k)
    return ranked.select("city", F.col("rank").cast("int"), "company_name", "postings")


def salary_rows(rows: DataFrame) -> DataFrame:
    """Each row with its parsed salary: currency, bounds in million VND, negotiable flag."""
    return rows.withColumns(salary_fields("salary"))


def salary_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Free-text salary of every trusted row parsed into currency, bounds and a negotiable flag."""
    rows = salary_rows(trusted(spark, base).select("job_id", "url_job", "salary"))
    return rows.select("job_id", "url_job", "salary", "currency", "salary_min", "salary_max", "negotiable")


def vnd_midpoints(rows: DataFrame) -> DataFrame:
    """Rows with a VND salary and both bounds, with their midpoint."""
    parsed = salary_rows(rows)
    return (parsed.filter((F.col("currency") == "VND") & F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull())
            .withColumn("midpoint", (F.col("salary_min") + F.col("salary_max")) / 2))


def salary_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Median (exact) and mean salary midpoint in million VND per city key."""
    mids = with_city(vnd_midpoints(trusted(spark, base, with_ids=False).select("salary", "job_city")))
    stats = exact_median(mids, ["city"], "midpoint", "median_midpoint", count_out="postings", mean_out="avg_midpoint")
    return stats.select("city", "postings", "median_midpoint", "avg_midpoint")


def salary_by_industry(spark: SparkSession, base: str) -> DataFrame:
    """Exact median salary midpoint in million VND per industry of the feed; a NULL industry is its own group."""
    mids = vnd_midpoints(feed_foundation(spark, base, with_ids=False).select("salary", "industry"))
    return exact_median(mids, ["industry"], "midpoint", "median_midpoint", count_out="postings").select("industry", "postings", "median_midpoint")


def unrouted_titles(web: DataFrame) -> DataFrame:
    """Section titles that cleaning ignores, with the postings that would gain text if they were recognised.

    ``label`` is the known label that a title equals but for case, white space
    or Unicode form; ``gained`` counts the postings that have nothing under it.
    """
    def unknown(section: F.Column) -> F.Column:
        return section["content"].isNotNull() & ~F.coalesce(section["title"].isin(*SECTION_LABELS), F.lit(False))

    sections = parse_sections(collapse_ascii_ws("job_description"))
    rows = web.filter(F.col("job_title").isNotNull()).select(sections.alias("sections"))
    absent = [section_content(F.col("sections"), label).isNull().cast("bigint").alias(name) for label, name in SECTION_LABELS.items()]
    titles = rows.select(F.filter("sections", unknown)["title"].alias("titles"), *absent)
    each = titles.select("*", F.explode(F.array_distinct("titles")).alias("title"))
    copies = F.size(F.filter("titles", lambda t: t.eqNullSafe(F.col("title"))))
    counted = each.groupBy("title").agg(F.sum(copies).alias("sections"), F.count(F.lit(1)).alias("postings"),
                                        *[F.sum(name).alias(name) for name in SECTION_LABELS.values()])
    keyed = counted.withColumn("_key", norm_key("title"))
    is_label = {label: F.col("_key") == " ".join(unicodedata.normalize("NFC", label).split()).lower() for label in SECTION_LABELS}
    return keyed.select("title", "sections", "postings",
                        F.coalesce(*[F.when(same, F.lit(label)) for label, same in is_label.items()]).alias("label"),
                        F.coalesce(*[F.when(same, F.col(SECTION_LABELS[label])) for label, same in is_label.items()]).alias("gained"))


def unrouted_section_titles(spark: SparkSession, base: str) -> DataFrame:
    """Description section titles of the web postings that cleaning ignores."""
    return unrouted_titles(table(spark, base, "web_postings"))


def approx_salary_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the midpoint per city (bounded memory per group)."""
    mids = with_city(vnd_midpoints(trusted(spark, base, with_ids=False).select("salary", "job_city")))
    q = F.percentile_approx("midpoint", [0.1, 0.5, 0.9], accuracy)
    return mids.groupBy("city").agg(F.count(F.lit(1)).alias("postings"), q.alias("_q")).select(
        "city", "postings", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def approx_companies_by_city(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct normalized company names per city; postings exact."""
    rows = with_city(trusted(spark, base, with_ids=False))
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct(norm_key("company_name"), rsd).alias("companies_estimate"))


def word_occurrences(spark: SparkSession, base: str) -> DataFrame:
    rows = trusted(spark, base, with_ids=False).filter(F.col("job_title").isNotNull())
    return rows.select(F.explode(title_words("job_title")).alias("word"))


def approx_top_title_words(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent title words with their occurrence counts.

    One aggregation pass with map-side combine: each task ships one partial
    count per distinct word, and the counts it returns are exact.
    """
    counts = word_occurrences(spark, base).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(k)


def title_word_counts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent title words per feed industry, each word counted once per posting."""
    rows = feed_foundation(spark, base, with_ids=False).filter(
        F.col("industry").isNotNull() & F.col("job_title").isNotNull())
    words = rows.select("industry", F.explode(F.array_distinct(title_words("job_title"))).alias("word"))
    counts = words.groupBy("industry", "word").agg(F.count(F.lit(1)).alias("postings"))
    ranked = top_k_per_group(counts, ["industry"], [F.col("postings").desc(), F.col("word").asc()], k)
    return ranked.select("industry", F.col("rank").cast("int"), "word", "postings")


def experience_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Postings per required years of experience (first digit run), NULL included, with their share."""
    rows = trusted(spark, base, with_ids=False).select(first_int("year_of_experience").alias("years"))
    counts = rows.groupBy("years").agg(F.count(F.lit(1)).alias("postings"))
    return share_of_total(counts, "postings")


def open_postings_asof(spark: SparkSession, base: str, as_of: dt.date = dt.date(2025, 1, 15)) -> DataFrame:
    """Open, expired and undated postings per city on ``as_of`` (fact deadline, trusted city)."""
    rows = with_city(trusted(spark, base, with_ids=False)).withColumn("_due", parse_any_date("due_date"))
    day = F.lit(as_of)
    return rows.groupBy("city").agg(
        F.count_if(F.col("_due") >= day).alias("open"),
        F.count_if(F.col("_due") < day).alias("expired"),
        F.count_if(F.col("_due").isNull()).alias("undated"),
    )


def same_text_key(col: str) -> F.Column:
    return norm_key(col)


def cross_source_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """URLs carried by both sources, their row counts and whether a title agrees."""
    feed = feed_foundation(spark, base, with_ids=False).select("url_job", "job_title").filter(F.col("url_job").isNotNull())
    web = (web_foundation(spark, base, with_ids=False).select(F.col("url").alias("url_job"), "job_title")
           .filter(F.col("url_job").isNotNull()))
    feed_n = feed.groupBy("url_job").agg(F.count(F.lit(1)).alias("feed_rows"))
    web_n = web.groupBy("url_job").agg(F.count(F.lit(1)).alias("web_rows"))
    both = feed_n.join(web_n, "url_job")
    feed_t = feed.select("url_job", same_text_key("job_title").alias("t")).filter(F.col("t").isNotNull()).distinct()
    web_t = web.select("url_job", same_text_key("job_title").alias("t")).filter(F.col("t").isNotNull()).distinct()
    agree = feed_t.join(web_t, ["url_job", "t"]).select("url_job").distinct().withColumn("same_title", F.lit(True))
    return (both.join(agree, "url_job", "left")
            .select("url_job", "feed_rows", "web_rows", F.coalesce("same_title", F.lit(False)).alias("same_title")))


def company_profile_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Company names whose postings carry two or more distinct company sizes."""
    rows = trusted(spark, base, with_ids=False).filter(F.col("company_name").isNotNull())
    grouped = rows.groupBy("company_name").agg(
        F.array_sort(F.collect_set("company_scale")).alias("scales"), F.count(F.lit(1)).alias("postings"))
    return grouped.filter(F.size("scales") >= 2).select("company_name", "scales", "postings")


def unpivot_counts(counts: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    keep = [c for c in counts.columns if c not in names]
    return counts.selectExpr(*[f"`{c}`" for c in keep], f"stack({len(names)}, {stacked}) as ({label}, {value})")


def section_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of crawled postings carrying each description section."""
    web = web_foundation(spark, base, with_ids=False)
    counts = web.agg(F.count(F.lit(1)).alias("postings"), *[F.count(c).alias(c) for c in SECTION_COLUMNS])
    long = unpivot_counts(counts, SECTION_COLUMNS, "section", "filled")
    return long.select("section", F.col("filled").cast("bigint"), "postings",
                       (F.col("filled") / F.col("postings")).alias("share"))


def completeness(layer: DataFrame, source: str) -> DataFrame:
    """NULL and blank counts of every column of one layer, in one pass."""
    cols = layer.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        aggs.append(F.count_if(is_blank(c)).alias(f"b__{c}"))
    wide = layer.agg(*aggs)
    pairs = ", ".join(f"'{c}', `n__{c}`, `b__{c}`" for c in cols)
    return wide.selectExpr(f"'{source}' as source", f"stack({len(cols)}, {pairs}) as (column_name, nulls, blanks)",
                           "rows").select("source", "column_name", "rows", "nulls", "blanks")


def field_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality profile of both foundation layers, job_id included."""
    return completeness(feed_foundation(spark, base), "feed").unionByName(
        completeness(web_foundation(spark, base), "web"))


def deadline_outcomes(values: DataFrame, source: str) -> DataFrame:
    outcome = (F.when(F.col("due_date").isNull(), F.lit("missing"))
               .when(parse_any_date("due_date").isNotNull(), F.lit("parsed"))
               .otherwise(F.lit("invalid")))
    return values.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(source).alias("source"), "outcome", "rows")


def deadline_quality(spark: SparkSession, base: str) -> DataFrame:
    """Deadlines per source that parse to a real date, fail, or are missing (raw web text)."""
    feed = feed_foundation(spark, base, with_ids=False).select("due_date")
    web = table(spark, base, "web_postings").filter(F.col("job_title").isNotNull()).select("due_date")
    return deadline_outcomes(feed, "feed").unionByName(deadline_outcomes(web, "web"))


# Reference SQL (DuckDB dialect, input tables as views under their names) for the
# reports above whose result plain SQL can state.

# ASCII white-space runs to one space, trimmed: the web cleanup step.
_WS = r"trim(regexp_replace({x}, '[ \t\n\v\f\r]+', ' ', 'g'))"
# The comparison key: NFC, any white-space run to one space, trimmed, lower case.
_KEY = r"lower(trim(regexp_replace(nfc_normalize({x}), '[\pZ\t\n\v\f\r\x{{85}}]+', ' ', 'g')))"
# Title words: NFC, lower case, split at every character that is not a letter, mark or digit.
_WORDS = r"regexp_split_to_array(lower(nfc_normalize({x})), '[^\pL\pM\pN]+')"


def _ws(x: str) -> str:
    return _WS.format(x=x)


def _key(x: str) -> str:
    return _KEY.format(x=x)


# Titled rows of both sources with the columns the reports read.
_TRUSTED_ROWS = f"""
  SELECT url_job, job_title, name_company AS company_name, company_size AS company_scale,
         job_address AS job_city, years_of_experience AS year_of_experience, source_batch
  FROM feed_postings WHERE job_title IS NOT NULL
  UNION ALL
  SELECT {_ws('url')}, {_ws('job_title')}, {_ws('company_name')}, {_ws('company_scale')},
         {_ws('job_city')}, {_ws('year_of_experience')}, NULL
  FROM web_postings WHERE job_title IS NOT NULL
"""

# Postings and distinct company keys per city key, split by source.
POSTINGS_PER_CITY_SQL = f"""
WITH t AS ({_TRUSTED_ROWS})
SELECT {_key('job_city')} AS city, COUNT(*) AS postings, COUNT(DISTINCT {_key('company_name')}) AS companies,
       COUNT(*) FILTER (WHERE source_batch IS NOT NULL) AS feed_postings,
       COUNT(*) FILTER (WHERE source_batch IS NULL) AS web_postings
FROM t
GROUP BY 1
"""

# Raw city values with their rows and key.
CITY_SPELLINGS_SQL = f"""
WITH t AS ({_TRUSTED_ROWS})
SELECT {_key('job_city')} AS city, job_city AS raw_value, COUNT(*) AS "rows"
FROM t
WHERE job_city IS NOT NULL
GROUP BY job_city
"""

# The five companies with the most postings per city key; ties by name.
TOP_COMPANIES_PER_CITY_SQL = f"""
WITH t AS ({_TRUSTED_ROWS}),
counts AS (
  SELECT {_key('job_city')} AS city, company_name, COUNT(*) AS postings
  FROM t WHERE job_city IS NOT NULL AND company_name IS NOT NULL
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY postings DESC, company_name) AS INTEGER) AS rank
  FROM counts
)
SELECT city, rank, company_name, postings FROM ranked WHERE rank <= 5
"""

# Postings per first digit run of the experience text, with their share.
EXPERIENCE_SHARES_SQL = f"""
WITH t AS ({_TRUSTED_ROWS}),
counts AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(year_of_experience, '([0-9]+)', 1), '') AS INTEGER) AS years,
         COUNT(*) AS postings
  FROM t GROUP BY 1
)
SELECT years, postings, postings / SUM(postings) OVER () AS share FROM counts
"""

# Company names carrying two or more distinct company sizes.
SIZE_CONFLICTS_SQL = f"""
WITH t AS ({_TRUSTED_ROWS})
SELECT company_name, list_sort(list_distinct(list(company_scale))) AS scales, COUNT(*) AS postings
FROM t
WHERE company_name IS NOT NULL
GROUP BY company_name
HAVING len(list_distinct(list(company_scale))) >= 2
"""

# URLs both sources carry, rows per source, and whether a title key agrees.
URLS_IN_BOTH_SOURCES_SQL = f"""
WITH feed AS (SELECT url_job, job_title FROM feed_postings WHERE job_title IS NOT NULL AND url_job IS NOT NULL),
web AS (
  SELECT {_ws('url')} AS url_job, {_ws('job_title')} AS job_title
  FROM web_postings WHERE job_title IS NOT NULL AND url IS NOT NULL
),
feed_n AS (SELECT url_job, COUNT(*) AS feed_rows FROM feed GROUP BY 1),
web_n AS (SELECT url_job, COUNT(*) AS web_rows FROM web GROUP BY 1),
agree AS (
  SELECT DISTINCT f.url_job FROM feed f JOIN web w
  ON f.url_job = w.url_job AND {_key('f.job_title')} = {_key('w.job_title')}
)
SELECT feed_n.url_job, feed_rows, web_rows, agree.url_job IS NOT NULL AS same_title
FROM feed_n JOIN web_n ON feed_n.url_job = web_n.url_job
LEFT JOIN agree ON feed_n.url_job = agree.url_job
"""

# The fifty most frequent title words over all titled rows; ties by word.
TOP_TITLE_WORDS_SQL = f"""
WITH t AS ({_TRUSTED_ROWS}),
words AS (SELECT unnest({_WORDS.format(x='job_title')}) AS word FROM t)
SELECT word, COUNT(*) AS occurrences
FROM words WHERE word <> ''
GROUP BY word
ORDER BY occurrences DESC, word
LIMIT 50
"""

# The ten most frequent title words per feed industry, a word counted once per posting.
TITLE_WORDS_PER_INDUSTRY_SQL = f"""
WITH words AS (
  SELECT industry, unnest(list_distinct({_WORDS.format(x='job_title')})) AS word
  FROM feed_postings WHERE industry IS NOT NULL AND job_title IS NOT NULL
),
counts AS (SELECT industry, word, COUNT(*) AS postings FROM words WHERE word <> '' GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY industry ORDER BY postings DESC, word) AS INTEGER) AS rank
  FROM counts
)
SELECT industry, rank, word, postings FROM ranked WHERE rank <= 10
"""
