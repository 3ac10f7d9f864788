"""Datasets and reports used by the dashboards."""
