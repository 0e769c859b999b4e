"""Reading and writing tables: batch and streaming reads, and write-once copies."""
