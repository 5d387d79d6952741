"""The lending layer: cleaning, metrics, loan book, audits, feeds and models."""
