"""Text preprocessing for language-model training: scoring, filtering, deduplication and encoding.

Nothing else in the library depends on this subpackage. See its ``README.md`` for usage.
"""
