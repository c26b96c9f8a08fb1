"""Column expressions: tokenizers, shingles, SHA-1 prefixes and wrapping arithmetic."""
