"""Batch jobs that move data from fetched pages through raw, bronze, silver and gold to the warehouse."""
