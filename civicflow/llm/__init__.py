"""Text-corpus operators: archives, de-duplication, tokens, languages, secrets and packing."""
