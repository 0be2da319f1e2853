"""Data quality checks that detect, quantify and track issues in the extracts and feeds."""
