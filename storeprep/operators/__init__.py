"""Table-level operators: monitoring aggregates, ordinals, alignment, quality checks and merges."""
