"""Data quality checks on ingested data: manifests, files, business rules, late arrivals, nulls and unknown codes."""
