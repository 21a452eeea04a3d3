"""Operators for preparing language-model training data at scale: deduplication, filtering, mixing, sharding, encoding."""
