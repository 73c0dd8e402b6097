"""Preparation of text corpora for language-model training.

Each module holds one operator and the job that applies it to a stored table:
duplicate removal, benchmark decontamination, page text extraction, quality,
language and toxicity scores, and tokenisation.
"""
