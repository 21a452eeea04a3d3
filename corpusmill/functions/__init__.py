"""Column-level functions: text rules, fixed patterns and ordering keys."""
