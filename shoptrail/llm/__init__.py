"""Prepare text corpora for language-model training: filter, deduplicate, mix, format and pack."""
