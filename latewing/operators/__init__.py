"""DataFrame-to-DataFrame operators. They take column names and know nothing about flights."""
