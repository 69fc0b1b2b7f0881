"""Operators of a training-data pipeline: chat formatting, packing, token files, fingerprints,
source mixing, near-duplicate search, secret, license and toxicity scans, embedding dedup."""
