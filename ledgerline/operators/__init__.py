"""DataFrame operators of the three record domains, the table changes and the rules."""
