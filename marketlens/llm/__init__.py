"""Operators that turn raw text tables into training data: tokenising, main-text extraction,
toxicity and quality filters, near-duplicate and substring removal, personal data, URL
filters, fingerprints and sequence packing."""
