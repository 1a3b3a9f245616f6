"""Table-maintenance and data-check operators."""
