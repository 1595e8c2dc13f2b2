"""Data integrity rules, applied as row validation on write and as full-table audits."""
