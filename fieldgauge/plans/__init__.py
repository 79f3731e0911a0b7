"""Query plan building blocks that keep task sizes bounded under data skew."""
