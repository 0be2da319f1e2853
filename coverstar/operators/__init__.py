"""Reusable DataFrame transformations designed to tolerate data skew and executor loss."""
