"""Validate, enrich, model and reconcile a health insurer's data on Apache Spark."""

# Recorded on every enriched row and fact for lineage, so a row can be traced to the rules that produced it.
JOB_VERSION = "1.0.0"
