"""Query patterns shared by the operators, each designed to handle heavily skewed keys."""
