"""Preparation of text corpora for language-model training: scoring, language
identification, near-duplicates, decontamination, tokenization, licence scans,
web archives, page extraction and vector search. Each module holds one
operator and the job that applies it to a folder of tables."""
