"""Spark ML models of respondent behaviour and answers."""
