"""Reading source tables and deltas; the versioned store jobs write to."""
