"""Preparation of text corpora for language-model training: filtering, deduplication,
decontamination, scoring, sharding and token output, each as a Spark job over ``documents``."""
