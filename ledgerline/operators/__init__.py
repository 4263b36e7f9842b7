"""DataFrame -> DataFrame transforms. No operator reads or writes storage."""
