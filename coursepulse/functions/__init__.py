"""Column expressions: UTC calendar parts, log-time parsing, words, levels, titles and scores."""
