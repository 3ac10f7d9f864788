"""Graph algorithms on edge DataFrames with ``src`` and ``dst`` columns.

Each step materializes its result, so losing an executor recomputes at most one step. Input edges are scanned more than
once and should also be materialized.
"""
