"""Generic DataFrame operators; columns, thresholds and rules are parameters."""
