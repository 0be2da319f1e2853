"""The daily pipeline: ingest the extracts, enrich the latest one and refresh the warehouse from it."""
