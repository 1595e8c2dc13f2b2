"""Multi-table changes: bed assignments, discharge propagation and patient merges."""
