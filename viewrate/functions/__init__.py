"""Column builders for the log's text rules and the feature keys."""
