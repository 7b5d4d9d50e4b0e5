"""Credit-default scoring on Spark, from related raw tables to one probability per applicant."""

__version__ = "0.1.0"
