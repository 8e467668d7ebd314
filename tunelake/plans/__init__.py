"""End-to-end jobs. Each job reads the service's tables from a folder, runs the
operators, writes what it must keep, and returns its main result as a DataFrame."""
