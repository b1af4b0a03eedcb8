"""The analyses: each takes and returns DataFrames and triggers no action."""
