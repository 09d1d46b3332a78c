"""Generic relational operators: current state per key, incremental merges,
type-2 history, whole-row differences and data-quality checks."""
