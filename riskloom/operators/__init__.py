"""DataFrame-to-DataFrame operators: filters, versioning, joins, aggregates."""
