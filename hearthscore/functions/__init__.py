"""Column expressions: text cleaning, label rules and score arithmetic."""
