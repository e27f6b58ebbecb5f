"""The incident models: staging, dimensions, fact, rollups, change feed, warehouse."""
