"""Full-text, vector and hybrid document search."""
