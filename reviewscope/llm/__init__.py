"""Preparation of text corpora for language-model training: deduplication, extraction, filters, mixing, scans."""
