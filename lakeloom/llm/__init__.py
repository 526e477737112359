"""Operators for preparing text corpora: deduplication, decontamination, scoring, packing."""
