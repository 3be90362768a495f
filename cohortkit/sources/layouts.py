"""Layouts of the input CSV datasets. Fields are matched by position, regardless of header names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """The CSV format of one dataset: its separator and each field's name and declared type."""

    dataset: str
    separator: str
    fields: Mapping[str, str]

    @property
    def width(self) -> int:
        return len(self.fields)


FACULTY = Layout(
    "faculty",
    ",",
    {
        "faculty_id": "bigint",
        "full_name": "string",
        "job_position": "string",
        "department": "string",
        "institution_id": "bigint",
        "work_location": "string",
        "expertise": "string",
        "experience": "string",
        "qualification": "string",
        "highest_qualification": "string",
        "honours_and_awards": "string",
        "start_year": "int",
        "years_of_experience": "int",
    },
)
COMPANIES = Layout(
    "companies",
    ",",
    {
        "list_rank": "bigint",
        "company_name": "string",
        "website": "string",
        "state_code": "string",
        "revenue": "string",
        "growth_pct": "double",
        "industry": "string",
        "workers": "int",
        "previous_workers": "int",
        "founded": "int",
        "years_on_list": "int",
        "metro": "string",
        "city": "string",
    },
)
CAREERS = Layout(
    "careers",
    ",",
    {
        "field_of_study": "string",
        "occupation": "string",
        "industry": "string",
        "age": "int",
        "years_of_experience": "int",
        "job_satisfaction": "int",
        "work_life_balance": "int",
        "job_opportunities": "int",
        "salary": "double",
        "has_mentor": "boolean",
    },
)
JOB_SEEKERS = Layout(
    "job_seekers",
    ",",
    {
        "enrollee_id": "bigint",
        "city": "string",
        "city_development_index": "double",
        "education_level": "string",
        "major_discipline": "string",
        "experience": "string",
        "company_size": "string",
        "company_type": "string",
        "training_hours": "int",
    },
)
STARTUPS = Layout("startups", ";", {"startup_name": "string", "description": "string"})
RESEARCHERS = Layout(
    "researchers",
    ";",
    {"full_name": "string", "research_area": "string", "description": "string"},
)

ALL_LAYOUTS = (FACULTY, COMPANIES, CAREERS, JOB_SEEKERS, STARTUPS, RESEARCHERS)
