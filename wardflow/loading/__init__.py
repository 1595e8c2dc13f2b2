"""Loaders that write rows to the warehouse while enforcing the declared constraints.

Every loader commits once, so it can be interrupted and rerun. Foreign keys are validated against
the warehouse itself. ``parents`` may specify a fallback source, used only for tables missing from
the warehouse.
"""
