"""Reading and writing: raw tables, topics, the CSV archive, keyed tables."""
