"""DataFrame transforms: filters, joins, dedup, history, upserts, maintenance."""
