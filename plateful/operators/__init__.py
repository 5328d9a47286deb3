"""DataFrame operators: cleaning, scoping, numbering, mining, metrics."""
