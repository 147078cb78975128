"""Operators that turn raw text into training data: mixing, deduplication,
decontamination, extraction, filtering, scoring and vector search."""
