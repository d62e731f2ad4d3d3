"""Column expressions: text cleaning, n-gram slicing and record parsing."""
