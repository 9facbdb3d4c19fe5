"""Column functions for text cleaning, URL handling, and HTML and JSON parsing."""
