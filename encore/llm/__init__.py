"""Preparation of text corpora for language-model training: filtering, deduplication,
decontamination, archiving, placement and packing of documents, all as Spark jobs."""
