"""Corpus preparation for language models: extraction, filtering, deduplication, tokenization, sharding and search.

Nothing else in Hazeline depends on this subpackage. Its operators share these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Each row is a separate document, even if its id is null or duplicated, unless the operator documents otherwise.
- Operators that add columns overwrite input columns of the same name and pass all others through.
"""
