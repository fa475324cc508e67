"""Row-level column expressions, each computed from a single input row."""
