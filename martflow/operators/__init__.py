"""DataFrame-to-DataFrame operators of the warehouse, usable in batch and streaming."""
