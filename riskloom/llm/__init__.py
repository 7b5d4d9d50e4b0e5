"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and tokenisation.

Every operator takes DataFrames and column names; ``jobs`` applies them to a directory of tables. Nothing else in
the library depends on this package.
"""
