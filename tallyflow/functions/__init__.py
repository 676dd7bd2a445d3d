"""Column expressions: strict parsing of raw text, code and name corrections, text and calendar keys."""
