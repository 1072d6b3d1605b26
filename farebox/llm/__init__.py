"""Operators that prepare text corpora: deduplication, decontamination, scoring, cleaning and mixing."""
