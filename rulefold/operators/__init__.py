"""DataFrame-to-DataFrame operators: squashing, reconciliation, family routing, skew-safe ordinals,
connected components, pull merging, per-family workbooks and round-trip checks."""
