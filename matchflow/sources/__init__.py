"""I/O for input tables, exchange files, persisted tables and scratch space."""
