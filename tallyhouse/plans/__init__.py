"""Batch jobs: file loads, master data, the warehouse and the mart."""
