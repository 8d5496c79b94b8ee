"""Football players, their history, replacement levels, valuations and trends."""
