"""Multi-step jobs: the versioned table store, daily refresh pipelines and the report."""
