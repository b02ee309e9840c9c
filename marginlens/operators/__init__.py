"""Generic DataFrame operators; they take column names, not the sales schema."""
