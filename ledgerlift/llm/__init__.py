"""Preparation of text corpora for training language models: near-duplicate removal,
quality and toxicity rules, tokenization, packing, web archives and page extraction.
Nothing outside this package imports it."""
