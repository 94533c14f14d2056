"""Corpus preparation for language-model training: cleaning, deduplication, scoring,
mixing, token counting and token output over a table of documents."""
