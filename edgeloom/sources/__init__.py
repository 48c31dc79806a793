"""Graph readers and generators."""
