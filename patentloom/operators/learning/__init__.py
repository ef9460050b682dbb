"""Machine learning models trained on patent text and portfolios."""
