"""Table operators of the lake."""
