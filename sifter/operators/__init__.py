"""DataFrame -> DataFrame building blocks: quality checks, joins and version selection, metrics."""
