"""Column expressions for text cleaning, XML parsing, wiki links, line formats and scoring."""
