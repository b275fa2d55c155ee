"""Jobs: each wires the source tables or the stored dataset to operators and sinks."""
