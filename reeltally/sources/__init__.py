"""Readers and writers: the web API, topics, keyed tables, date partitions and the catalog."""
