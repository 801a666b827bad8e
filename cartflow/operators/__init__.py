"""DataFrame-to-DataFrame building blocks: cleaning, joins, features, sequences, statistics."""
