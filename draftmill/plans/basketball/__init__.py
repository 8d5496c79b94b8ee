"""Basketball players, their history, replacement levels and valuations."""
