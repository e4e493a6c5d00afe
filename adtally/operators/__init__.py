"""Table steps: cleaning and range filters, per-key aggregates, outer joins, derived measures."""
