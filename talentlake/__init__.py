"""A data lake for job adverts, code repositories and developer surveys, built on Spark."""

__version__ = "0.1.0"
