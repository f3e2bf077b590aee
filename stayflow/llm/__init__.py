"""Preparing text corpora for language-model training: labelling, filtering, de-duplicating, hiding personal data, tokenising."""
