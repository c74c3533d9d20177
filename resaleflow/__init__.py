"""resaleflow: cleaning, reporting and auditing of second-hand phone listings on Spark."""

from .operators.cleaning import CleaningRules, clean_listings
from .schema import CLEANED_SCHEMA, RAW_SCHEMA

__all__ = ["CLEANED_SCHEMA", "RAW_SCHEMA", "CleaningRules", "clean_listings"]
