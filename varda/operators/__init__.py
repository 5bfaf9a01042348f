"""Table operators: ordered deduplication, ranking, slicing, quality checks, validation,
uniqueness, document mutations, text search and column profiles."""
