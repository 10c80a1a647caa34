"""Column expressions: text repair, labels, address rules and repeatable draws."""
