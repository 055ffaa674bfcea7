"""Jobs: read the tables of a folder, run operators, write outputs, return a result."""
