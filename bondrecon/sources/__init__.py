"""Data sources for the book and feeds: files, a relational database and raw price sheets."""
