"""DataFrame-to-DataFrame operators: manifest, decoding, cleaning, series, reports, ranking and analytics."""
