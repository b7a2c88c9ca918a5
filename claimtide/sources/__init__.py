"""Reading source tables and files, and storing and publishing results."""
