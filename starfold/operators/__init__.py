"""DataFrame operators: keep-first dedupe, rule routing, reconciliation, profiles, change detection, sketches."""
