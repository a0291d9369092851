"""DataFrame operators shared by the pipelines: keyed merges, ordered sequences and sinks."""
