"""Operators that prepare text for language-model training: cleaning, deduplication, mixing and encoding."""
