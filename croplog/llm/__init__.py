"""Preparing text for language-model training: deduplication, filtering, formatting, archiving and mixing."""
