"""Sources: tables, topic dumps, wide-column cell dumps, files and JDBC."""
