"""Pipelines that chain operators through persisted files and tables."""
