"""Operators for preparing language-model training corpora on Spark: near-duplicate and
repeated-span removal, benchmark decontamination, quality and toxicity models, secret
scanning, main-text extraction from web pages and sequence packing."""
