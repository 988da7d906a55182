"""Column expressions used by cleaning and reports.

All are built-in Spark SQL expressions, so they run inside whole-stage code
generation and behave the same on batch and streaming DataFrames.
"""

from feedlens.functions.cleaning import (
    coordinates,
    expand_count_suffix,
    follower_count_to_int,
    full_name,
    nullify_placeholder,
    strip_text,
)
from feedlens.functions.hashing import record_digest, uniform_hash
from feedlens.functions.time import format_timestamp, parse_timestamp
from feedlens.functions.groups import age_group
from feedlens.functions.geo import coordinates_problem, valid_coordinates

__all__ = [
    "age_group",
    "coordinates",
    "coordinates_problem",
    "expand_count_suffix",
    "follower_count_to_int",
    "format_timestamp",
    "full_name",
    "nullify_placeholder",
    "parse_timestamp",
    "record_digest",
    "strip_text",
    "uniform_hash",
    "valid_coordinates",
]
