"""Retail and customer analytics on Spark.

The package turns the raw tables of a clothing web shop into a cleaned staging
layer, a star schema and customer marts, audits them, segments customers by
recency, frequency and monetary value, follows how they move between segments
from year to year and studies what precedes an upgrade.  Every operator is a
plain function from DataFrames to DataFrames so that Catalyst plans each job as
a whole.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
