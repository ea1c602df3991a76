"""DataFrame-to-DataFrame operators: cleaning, features, forest, filters, reports."""
