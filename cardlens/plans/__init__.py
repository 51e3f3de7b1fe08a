"""Jobs over a folder of raw feeds: each reads the feeds it needs, runs the
operators and, where the job persists a table, writes and reads it back."""
