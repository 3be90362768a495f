"""Entity columns, cleaning rules and text preparation shared by the batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortkit.functions.casts import lenient_integer
from cohortkit.functions.text import (
    concat_text_columns,
    tokenize_letters,
    tokenize_whitespace,
)
from cohortkit.operators.impute import (
    fill_missing,
    fill_by_type,
    fill_years_since,
    compute_fill_values_by_type,
)
from cohortkit.operators.tfidf import Vocabulary, documents
from cohortkit.sources.tables import read_stop_words, read_table

REPORTING_YEAR = 2025

FACULTY_TEXTS = (
    "department",
    "work_location",
    "expertise",
    "experience",
    "qualification",
    "honours_and_awards",
)
FACULTY_YEARS = ("start_year", "years_of_experience")
FACULTY_PROFILE = ("job_position", "department", "expertise", "highest_qualification")
COMPANY_MEASURES = ("growth_pct", "previous_workers", "founded", "years_on_list")
CAREER_MEASURES = (
    "age",
    "years_of_experience",
    "job_satisfaction",
    "work_life_balance",
    "job_opportunities",
    "salary",
)
JOB_SEEKER_MEASURES = ("city_development_index", "training_hours")
JOB_SEEKER_CATEGORIES = (
    "city",
    "education_level",
    "major_discipline",
    "experience",
    "company_size",
    "company_type",
)

# Keys of the faculty and company rows that are checked manually after cleaning.
SPOT_CHECK_FACULTY_IDS = (56586, 556358)
SPOT_CHECK_COMPANY_RANKS = (4,)


def with_integer_years(faculty: DataFrame) -> DataFrame:
    """Cast faculty year strings such as ``'2005.0'`` to integers; invalid values become null."""
    string_columns = [
        name
        for name, data_type in faculty.dtypes
        if name in FACULTY_YEARS and data_type == "string"
    ]
    return faculty.withColumns(
        {name: lenient_integer(col(name)) for name in string_columns}
    )


def fit_faculty_fill_values(faculty: DataFrame) -> dict[str, Any]:
    """Compute the faculty fill values: a placeholder for text columns and the maximum for ``start_year``."""
    return compute_fill_values_by_type(
        with_integer_years(faculty), [*FACULTY_TEXTS, "start_year"]
    )


def clean_faculty(
    faculty: DataFrame,
    current_year: int | None,
    fill_values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Cast the year columns and impute missing values, fitting ``fill_values`` on the input if not given.

    Experience is derived last, so a row that lacks both year columns uses the imputed start year.
    """
    filled = fill_missing(
        with_integer_years(faculty),
        fit_faculty_fill_values(faculty) if fill_values is None else fill_values,
    )
    return fill_years_since(filled, "years_of_experience", "start_year", current_year)


def clean_companies(companies: DataFrame) -> DataFrame:
    """Impute ``workers`` and ``metro``, using the maximum for numeric columns and a placeholder for strings."""
    return fill_by_type(companies, ["workers", "metro"])


def description_analyzer(spark: SparkSession, data_dir: str) -> Column:
    """Build the tokenizer for startup and researcher descriptions: keep only letters and remove stop words."""
    return tokenize_letters(col("text"), read_stop_words(spark, data_dir))


def profile_analyzer(spark: SparkSession, data_dir: str) -> Column:
    """Build the tokenizer for faculty profiles: split on whitespace, keep punctuation and remove stop words."""
    return tokenize_whitespace(col("text"), read_stop_words(spark, data_dir))


def read_faculty_documents(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Read the profile text of each faculty row as a document."""
    return documents(
        read_table(spark, data_dir, "faculty"),
        concat_text_columns(FACULTY_PROFILE),
        "row_id",
        *keys,
    )


def startup_documents(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Read the description of each startup as a document."""
    return documents(
        read_table(spark, data_dir, "startups"), "description", "startup_id", *keys
    )


def read_new_startup_documents(
    spark: SparkSession, data_dir: str, *keys: str
) -> DataFrame:
    """Read the description of each new startup seeking researchers as a document."""
    return documents(
        read_table(spark, data_dir, "new_startups"),
        "description",
        "new_startup_id",
        *keys,
    )


def read_researcher_documents(
    spark: SparkSession, data_dir: str, *keys: str, text: str = "description"
) -> DataFrame:
    """Read the description, or another text column, of each researcher as a document."""
    return documents(
        read_table(spark, data_dir, "researchers"), text, "researcher_id", *keys
    )


def fit_startup_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Fit the vocabulary on the startups only. Researchers are vectorised with it but never affect the fit."""
    return Vocabulary.fit(
        startup_documents(spark, data_dir), description_analyzer(spark, data_dir)
    )


def union_entities(
    startups: DataFrame, researchers: DataFrame, *columns: str
) -> DataFrame:
    """Union startups and researchers into one DataFrame of ``side``, ``entity_id`` and the given shared columns."""

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            lit(side).alias("side"), col(f"{side}_id").alias("entity_id"), *columns
        )

    return tag_side(startups, "startup").unionByName(
        tag_side(researchers, "researcher")
    )
