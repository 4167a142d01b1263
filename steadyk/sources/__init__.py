"""I/O for input tables, vector text files, shared temporary storage and checkpoint state."""
