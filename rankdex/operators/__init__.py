"""DataFrame -> DataFrame operators of the index job."""
