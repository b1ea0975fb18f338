"""Reports kept current while source rows arrive as a stream."""
