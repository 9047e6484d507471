"""Jobs composed from operators: pipelines, silver views and reports."""
