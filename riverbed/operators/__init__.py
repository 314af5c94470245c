"""Reusable DataFrame operators: filters, joins, keyed upserts, dense ids,
ordered-sequence helpers, top-k, sketches and graph components."""
