"""Reading lake tables, the key registry and SQL script folders; external tables; appends."""
