"""Data sources and sinks: declared input tables, files stored in binary columns, databases and published outputs."""
