"""Preparing text corpora for language-model training: filtering, de-duplication,
decontamination, tokenising, packing, scoring and archive conversion."""
