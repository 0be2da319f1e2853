"""Models trained on the insurance portfolio, to validate or replace the manually set bands and weights.

All models are fitted on every row by distributed aggregation; only fixed-size aggregates reach the driver.
They are stored as small coefficient tables and applied as plain column expressions. Region cardinality
is unbounded, so region effects are stored in a separate table and joined in.
"""
