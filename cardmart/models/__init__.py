"""Scoring and estimation models, trained with Spark ML on the full dataset."""
