"""Jobs: read the raw tables from a folder, run the operators, write outputs, return results."""
