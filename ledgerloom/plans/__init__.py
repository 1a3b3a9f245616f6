"""Business jobs, one module per subject area."""
