"""Data sources and storage: input tables, CSV extracts and the three storage layers."""
