"""Questionnaire analytics on Spark: request intake, event ingestion, marts, features and models."""

from formlake.session import build_session, configure
from formlake.sources.datasets import Dataset, read_table
from formlake.sources.lakehouse import Lakehouse
from formlake.sources.topics import Topics

__all__ = ["Dataset", "Lakehouse", "Topics", "build_session", "configure", "read_table"]
