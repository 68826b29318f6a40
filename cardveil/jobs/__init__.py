"""Jobs that compose operators and write their results: tokenization, publishing and token map maintenance."""
