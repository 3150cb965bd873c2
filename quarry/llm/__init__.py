"""Preparation of text corpora for training language models: language
identification, duplicate removal, benchmark decontamination, token counting,
web archives, language-model scoring, packing and toxicity scoring."""
