"""DataFrame -> DataFrame building blocks: cleaning, joins, ranking, sampling,
sessions, data-quality checks, text grouping and learning."""
