"""Column lists, rename maps, labels and the star specification.

These are data, not logic: the operators take them as arguments, so the same
operators also run on other inputs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical names of the feed columns: landed name -> foundation name.
FEED_RENAMES = {
    "name_company": "company_name",
    "company_size": "company_scale",
    "job_description": "job_responsibilities",
    "job_requirements": "requirements",
    "job_address": "job_city",
    "number_cadidate": "number_candidate",
    "years_of_experience": "year_of_experience",
    "submission_deadline": "due_date",
}

# Header of the third-party feed CSV -> landed column name.
FEED_HEADERS = {
    "URL Job": "url_job",
    "Job Title": "job_title",
    "Name Company": "name_company",
    "Company Overview": "company_overview",
    "Company Size": "company_size",
    "Company Address": "company_address",
    "Job Description": "job_description",
    "Job Requirements": "job_requirements",
    "Benefits": "benefits",
    "Job Address": "job_address",
    "Job Type": "job_type",
    "Gender": "gender",
    "Number Cadidate": "number_cadidate",
    "Career Level": "career_level",
    "Years of Experience": "years_of_experience",
    "Salary": "salary",
    "Submission Deadline": "submission_deadline",
    "Industry": "industry",
}

FEED_RAW_COLUMNS = list(FEED_HEADERS.values()) + ["source_batch"]

# The crawler's CSV columns, in the order it writes them.
WEB_RAW_COLUMNS = [
    "job_title", "company_name", "company_scale", "company_field", "company_address", "salary",
    "year_of_experience", "job_city", "due_date", "job_description", "url",
]

# Description section titles of the job site -> foundation column (exact, NFC).
SECTION_LABELS = {
    "Mô tả công việc": "job_responsibilities",
    "Yêu cầu ứng viên": "requirements",
    "Quyền lợi": "benefits",
    "Địa điểm làm việc": "working_location",
    "Thời gian làm việc": "working_time",
    "Cách thức ứng tuyển": "application_method",
}
SECTION_COLUMNS = list(SECTION_LABELS.values())

# Labels of the info boxes on a posting page -> extracted column (exact, NFC).
BOX_LABELS = {
    "Mức lương": "salary",
    "Kinh nghiệm": "year_of_experience",
    "Địa điểm": "job_city",
}

# Deadline text of a web posting without a usable date ("expired").
EXPIRED_LABEL = "Hết Hạn"

# Value given to a required dimension attribute that is NULL.
UNKNOWN = "Unknown"

FEED_FOUNDATION_COLUMNS = [
    "job_id", "url_job", "job_title", "company_name", "company_overview", "company_scale",
    "company_address", "job_responsibilities", "requirements", "benefits", "job_city", "job_type",
    "gender", "number_candidate", "career_level", "year_of_experience", "salary", "due_date",
    "industry", "source_batch",
]

WEB_FOUNDATION_COLUMNS = [
    "job_id", "url", "job_title", "company_name", "company_scale", "company_field",
    "company_address", "salary", "year_of_experience", "job_city", "due_date",
] + SECTION_COLUMNS

TRUSTED_COLUMNS = [
    "job_id", "url_job", "job_title", "company_name", "company_overview", "company_scale",
    "company_field", "company_address", "job_city", "salary", "year_of_experience", "due_date",
    "job_responsibilities", "requirements", "benefits", "job_type", "gender", "number_candidate",
    "career_level", "industry", "working_location", "working_time", "application_method",
    "source_batch",
]

SECTION_TYPE = T.ArrayType(
    T.StructType([T.StructField("title", T.StringType()), T.StructField("content", T.StringType())])
)


class Dimension:
    """A dimension: its table, key column, attribute columns and required attributes."""

    def __init__(self, table: str, key: str, attributes: list[str], required: list[str]):
        self.table = table
        self.key = key
        self.attributes = attributes
        self.required = required


DIMENSIONS = {
    "dim_company": Dimension(
        "dim_company", "company_id",
        ["company_name", "company_overview", "company_scale", "company_field"], ["company_name"]),
    "dim_industry": Dimension("dim_industry", "industry_id", ["industry"], []),
    "dim_job_type": Dimension("dim_job_type", "job_type_id", ["job_type"], ["job_type"]),
    "dim_working_location": Dimension(
        "dim_working_location", "working_location_id",
        ["working_location", "job_city", "company_address"], ["working_location", "job_city"]),
    "dim_working_time": Dimension("dim_working_time", "working_time_id", ["working_time"], ["working_time"]),
}

FACT_TABLE = "fact_job_postings"
FACT_COLUMNS = [
    "job_id", "url_job", "job_title", "company_id", "industry_id", "working_location_id",
    "working_time_id", "job_type_id", "salary", "number_candidate", "year_of_experience", "due_date",
]
FACT_KEYS = ["company_id", "industry_id", "working_location_id", "working_time_id", "job_type_id"]

# Warehouse column limits: key columns are VARCHAR(50), salary VARCHAR(255).
KEY_LENGTH = 50
SALARY_LENGTH = 255

STAR_TABLES = list(DIMENSIONS) + [FACT_TABLE]

# Classes of the posting page (matched as whole class tokens).
PAGE_TITLE_CLASS = "job-detail__info--title"
PAGE_DEADLINE_CLASS = "job-detail__info--deadline"
PAGE_BOX_CLASS = "job-detail__info--section"
PAGE_BOX_LABEL_CLASS = "job-detail__info--section-content-title"
PAGE_BOX_VALUE_CLASS = "job-detail__info--section-content-value"
PAGE_SECTION_CLASS = "job-description__item"
PAGE_SECTION_CONTENT_CLASS = "job-description__item--content"
PAGE_SECTION_TITLE_TAG = "h3"
# Company fields: (enclosing class, value class) of a descendant selector.
PAGE_COMPANY_FIELDS = {
    "company_name": ("company-name", "name"),
    "company_scale": ("company-scale", "company-value"),
    "company_field": ("company-field", "company-value"),
    "company_address": ("company-address", "company-value"),
}
# Posting links on a listing page: anchors below an element of this class.
LISTING_LINK_CLASS = "title"

# Columns of an extracted posting, in the crawler's order, and of its web CSV.
EXTRACTED_TEXT_COLUMNS = [
    "job_title", "company_name", "company_scale", "company_field", "company_address", "salary",
    "year_of_experience", "job_city", "due_date",
]
EXTRACTED_COLUMNS = ["line_no", "url"] + EXTRACTED_TEXT_COLUMNS + ["sections"]

# One JSON Lines record of the page archive.
ARCHIVE_RECORD = T.StructType([T.StructField("url", T.StringType()), T.StructField("html", T.StringType())])
