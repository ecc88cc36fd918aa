"""DataFrame -> DataFrame steps: parsing, settings, lookups, layout, encoding, models, metrics."""
