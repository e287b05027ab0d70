"""Preparing text for language-model training: deduplication, filtering, archives, chat and mixing."""
