"""DataFrame -> DataFrame transforms. None does I/O; all use the caller's session."""
