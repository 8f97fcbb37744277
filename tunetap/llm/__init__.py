"""Operators for preparing language-model training data: filters, joins, packing, tokens."""
