"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this subpackage.
"""
