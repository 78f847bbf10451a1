"""The retail pipeline, whole runs and the weekly replay, reports, and the query catalog."""
