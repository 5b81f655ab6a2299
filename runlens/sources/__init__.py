"""Readers and writers: the stored tables, the topic wire format, the raw lake
table with commit history, and the hourly rollup store."""
