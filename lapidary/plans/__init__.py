"""Business jobs composed from the generic operators.

Each module exposes pure transformations on DataFrames and ``run_*`` functions that
read the lake tables from a folder, so the same logic serves tests and production.
"""
