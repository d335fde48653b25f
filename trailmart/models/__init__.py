"""Models trained on the matrix and browsing features."""
