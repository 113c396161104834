"""Preparation of language-model training data: language, duplicates, benchmark leaks, personal
data, quality, toxicity, token counts, chat logs and source mixing over tables of documents."""
