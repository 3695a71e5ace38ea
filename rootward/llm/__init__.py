"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package.
"""
