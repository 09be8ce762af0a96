"""Preparing text for language-model training: filtering, deduplication, scoring and encoding."""
