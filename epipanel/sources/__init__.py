"""Table readers and the CSV source and sink."""
