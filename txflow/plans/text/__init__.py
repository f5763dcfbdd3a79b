"""Word and character frequencies for text corpora."""
