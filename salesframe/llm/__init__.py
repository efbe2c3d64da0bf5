"""Corpus preparation for language-model training: deduplication, quality
scoring, page extraction, tokenisation, packing and secret scanning over
tables of documents.  Nothing else in the library imports this subpackage."""
