"""Models fitted to a site's own history. Spark aggregates the data to bounded statistics; no model uses raw rows."""
