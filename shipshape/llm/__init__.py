"""Preparation of text corpora for training language models: cleaning, deduplication,
decontamination, screening and mixing. Nothing else in the library imports this package."""
