"""Preparation of text corpora for language-model training: near-duplicate and
substring removal, quality and secret scans, source mixing, packing and
vector search, each as a Spark job over whole tables."""
