"""Jobs: read the source tables from a folder, run the operators, write the marts."""
