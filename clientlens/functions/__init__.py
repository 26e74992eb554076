"""Table-agnostic column expressions and helpers."""
